SELECT * EXCLUDE (stage) FROM best WHERE stage IS NULL OR stage = 'outlier'
