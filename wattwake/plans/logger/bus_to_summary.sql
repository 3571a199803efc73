-- uses: logged_track AS sensor_log, flagged_headline
SELECT * FROM flagged_headline
