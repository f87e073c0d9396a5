SELECT date_id, year, month, day FROM dim_dates
