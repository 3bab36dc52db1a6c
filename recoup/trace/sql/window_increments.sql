-- uses: window_decay_ratios
SELECT * EXCLUDE (ratio) FROM window_decay_ratios
