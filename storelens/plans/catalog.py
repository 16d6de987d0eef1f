"""Every query job by name, for the command line and for tests."""

from __future__ import annotations

from storelens.plans import (
    audits,
    channels,
    commerce,
    experiments,
    funnels,
    graphs,
    ingest,
    kpis,
    models,
    navigation,
    products,
    profiles,
    retention,
    sessions,
    traffic,
)

JOBS = {
    "channel_conversion_report": channels.channel_conversion_report,
    "channel_session_counts": channels.channel_session_counts,
    "redacted_channel_audit": channels.redacted_channel_audit,
    "session_channel_attribution": channels.session_channel_attribution,
    "channel_landing_matrix": channels.channel_landing_matrix,
    "channel_landing_lift": channels.channel_landing_lift,
    "multi_touch_attribution": channels.multi_touch_attribution,
    "closed_funnel": funnels.closed_funnel,
    "unordered_funnel": funnels.unordered_funnel,
    "first_visit_funnel": funnels.first_visit_funnel,
    "funnel_by_segment": funnels.funnel_by_segment,
    "view_drop_stratified_test": funnels.view_drop_stratified_test,
    "post_product_funnel": funnels.post_product_funnel,
    "funnel_bottleneck": funnels.funnel_bottleneck,
    "funnel_bottleneck_by_count": funnels.funnel_bottleneck_by_count,
    "funnel_by_landing_type": funnels.funnel_by_landing_type,
    "landing_path_funnel": funnels.landing_path_funnel,
    "returning_user_funnel_by_week": funnels.returning_user_funnel_by_week,
    "new_vs_returning_funnel": funnels.new_vs_returning_funnel,
    "geo_conversion": funnels.geo_conversion,
    "checkout_abandonment": funnels.checkout_abandonment,
    "sessionize_events": sessions.sessionize_events,
    "landing_page_report": sessions.landing_page_report,
    "sessions_with_landing": sessions.sessions_with_landing,
    "url_normalization": sessions.url_normalization,
    "analysis_window_events": sessions.analysis_window_events,
    "dataset_summary": sessions.dataset_summary,
    "time_to_first_product_view": sessions.time_to_first_product_view,
    "sessions_without_start_audit": sessions.sessions_without_start_audit,
    "page_sequence": navigation.page_sequence,
    "landing_distribution": navigation.landing_distribution,
    "exploration_depth": navigation.exploration_depth,
    "exit_patterns": navigation.exit_patterns,
    "session_depth_by_channel": navigation.session_depth_by_channel,
    "repeat_browsing": navigation.repeat_browsing,
    "product_reach": navigation.product_reach,
    "category_return": navigation.category_return,
    "page_transitions": navigation.page_transitions,
    "top_opening_paths": navigation.top_opening_paths,
    "frequent_page_sequences": navigation.frequent_page_sequences,
    "navigation_context_tree": navigation.navigation_context_tree,
    "kpi_category_to_product": navigation.kpi_category_to_product,
    "landing_url_bounce_report": navigation.landing_url_bounce_report,
    "cross_session_navigation": navigation.cross_session_navigation,
    "page_engagement_report": navigation.page_engagement_report,
    "weekly_range_retention": retention.weekly_range_retention,
    "retention_curve": retention.retention_curve,
    "retention_by_week_start": retention.retention_by_week_start,
    "return_survival_curve": retention.return_survival_curve,
    "first_visit_anchored_retention": retention.first_visit_anchored_retention,
    "kpi_view_item_rate_by_landing": kpis.kpi_view_item_rate_by_landing,
    "weekly_ui_kpi_scorecard": kpis.weekly_ui_kpi_scorecard,
    "view_rate_change_explained": kpis.view_rate_change_explained,
    "kpi_anomaly_alerts": kpis.kpi_anomaly_alerts,
    "sort_order_ab_test": experiments.sort_order_ab_test,
    "ab_test_by_device": experiments.ab_test_by_device,
    "exposure_quality_audit": experiments.exposure_quality_audit,
    "purchase_transactions": commerce.purchase_transactions,
    "revenue_by_channel": commerce.revenue_by_channel,
    "item_funnel": commerce.item_funnel,
    "category_performance": commerce.category_performance,
    "daily_traffic_kpis": commerce.daily_traffic_kpis,
    "weekly_cohort_revenue": commerce.weekly_cohort_revenue,
    "event_quality_audit": audits.event_quality_audit,
    "late_arrival_audit": audits.late_arrival_audit,
    "event_param_profile": audits.event_param_profile,
    "data_window_reconciliation": audits.data_window_reconciliation,
    "hourly_weekday_heatmap": traffic.hourly_weekday_heatmap,
    "approx_daily_unique_users": traffic.approx_daily_unique_users,
    "approx_session_duration_quantiles": traffic.approx_session_duration_quantiles,
    "approx_top_landing_paths": traffic.approx_top_landing_paths,
    "search_term_conversion": traffic.search_term_conversion,
    "session_keys_from_markers": traffic.session_keys_from_markers,
    "automated_traffic_detection": traffic.automated_traffic_detection,
    "user_profile_latest": profiles.user_profile_latest,
    "user_profile_history": profiles.user_profile_history,
    "audience_membership_daily": profiles.audience_membership_daily,
    "cross_device_identity_stitching": graphs.cross_device_identity_stitching,
    "path_page_rank": graphs.path_page_rank,
    "page_type_absorption": graphs.page_type_absorption,
    "ingest_daily_export": ingest.ingest_daily_export,
    "event_order_without_index": ingest.event_order_without_index,
    "purchase_propensity_model": models.purchase_propensity_model,
    "return_visit_model": models.return_visit_model,
    "session_path_clusters": models.session_path_clusters,
    "listing_position_report": products.listing_position_report,
    "listing_sort_order": products.listing_sort_order,
    "price_effect_report": products.price_effect_report,
    "product_recommendations": products.product_recommendations,
}
