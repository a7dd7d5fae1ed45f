-- uses: threshold_calibration
SELECT * FROM threshold_calibration WHERE archetype = 'BEHAVIORAL_DRIFT'
