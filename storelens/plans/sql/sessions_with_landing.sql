SELECT s.user_pseudo_id, s.ga_session_id, s.has_start, lt.landing_page, lt.normalized_landing_page, lt.landing_type
FROM sessions_all s LEFT JOIN landing_typed lt USING (user_pseudo_id, ga_session_id)
