SELECT * FROM {status_weeks}
