SELECT report, report_date, page, views, response_id, fetched_at FROM newest_response_counts
