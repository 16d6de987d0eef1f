SELECT user_pseudo_id, ga_session_id, landing_page, normalized_landing_page, landing_type FROM landing_typed
