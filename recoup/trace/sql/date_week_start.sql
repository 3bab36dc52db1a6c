-- uses: paid_installs
SELECT install_pk, install_date, install_date - (isodow(install_date) - 1)::INT AS install_week FROM paid_installs
