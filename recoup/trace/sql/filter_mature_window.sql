-- uses: mature_installs
SELECT * FROM mature_installs
