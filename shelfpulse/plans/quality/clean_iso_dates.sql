SELECT _id, timestamp, parsed_date FROM submission_dates
