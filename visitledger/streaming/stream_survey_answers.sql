SELECT * FROM clean_survey
