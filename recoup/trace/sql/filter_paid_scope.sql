-- uses: paid_installs
SELECT * FROM paid_installs
