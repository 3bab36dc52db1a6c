SELECT unnest([1, 3, 7, 14, 30, 60, 90, 120, 150, 180]) AS day
