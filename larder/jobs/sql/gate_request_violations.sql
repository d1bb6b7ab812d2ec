SELECT request_id, fault FROM judged_requests WHERE fault IS NOT NULL
