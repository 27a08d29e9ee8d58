SELECT response_id, browse_rows.*, views AS visits
FROM response_counts JOIN browse_rows ON url = page
WHERE report = 'browse'
