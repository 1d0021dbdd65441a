"""Reference SQL (DuckDB dialect) of the queries whose result SQL can state exactly.

Each statement reads the stored tables as views named after them.  The statements live
beside the code of their queries; this module pairs each with its job so that tests can
run both on the same tables and compare.
"""

from funnelspark.plans import dashboard
from funnelspark.operators import (
    audience,
    catalog,
    cleaning,
    datasets,
    duplicates,
    filters,
    kpis,
    preview,
    profile,
    rankings,
    timeseries,
)

REFERENCE_SQL = {
    "visitor_kpi_panel": (dashboard.visitor_kpi_panel_job, dashboard.VISITOR_KPI_PANEL_SQL),
    "upload_history": (datasets.upload_history_job, datasets.UPLOAD_HISTORY_SQL),
    "remove_duplicates": (duplicates.remove_duplicates_job, duplicates.REMOVE_DUPLICATES_SQL),
    "parse_amounts_legacy": (cleaning.parse_amounts_legacy_job, cleaning.PARSE_AMOUNTS_LEGACY_SQL),
    "visitor_date_bounds": (filters.visitor_date_bounds_job, filters.VISITOR_DATE_BOUNDS_SQL),
    "has_revenue": (profile.has_revenue_job, profile.HAS_REVENUE_SQL),
    "profile_dates": (profile.profile_dates_job, profile.PROFILE_DATES_SQL),
    "visitor_page": (dashboard.visitor_page_job, dashboard.VISITOR_PAGE_SQL),
    "trim_strings": (cleaning.trim_strings_job, cleaning.TRIM_STRINGS_SQL),
    "total_revenue": (kpis.total_revenue_job, kpis.TOTAL_REVENUE_SQL),
    "average_order_value": (kpis.average_order_value_job, kpis.AVERAGE_ORDER_VALUE_SQL),
    "repeat_rate": (kpis.repeat_rate_job, kpis.REPEAT_RATE_SQL),
    "ltv_90d": (kpis.ltv_90d_job, kpis.LTV_90D_SQL),
    "gross_refunded_net": (kpis.gross_refunded_net_job, kpis.GROSS_REFUNDED_NET_SQL),
    "acquisition_cost": (kpis.acquisition_cost_job, kpis.ACQUISITION_COST_SQL),
    "buyer_kpis": (kpis.buyer_kpis_job, kpis.BUYER_KPIS_SQL),
    "visitor_kpis": (kpis.visitor_kpis_job, kpis.VISITOR_KPIS_SQL),
    "new_vs_returning": (kpis.new_vs_returning_job, kpis.NEW_VS_RETURNING_SQL),
    "first_seen": (kpis.first_seen_job, kpis.FIRST_SEEN_SQL),
    "channel_performance": (rankings.channel_performance_job, rankings.CHANNEL_PERFORMANCE_SQL),
    "visitor_channel_ranking": (rankings.visitor_channel_ranking_job, rankings.VISITOR_CHANNEL_RANKING_SQL),
    "segment_conversions": (rankings.segment_conversions_job, rankings.SEGMENT_CONVERSIONS_SQL),
    "event_type_distribution": (rankings.event_type_distribution_job, rankings.EVENT_TYPE_DISTRIBUTION_SQL),
    "top_engaged_users": (rankings.top_engaged_users_job, rankings.TOP_ENGAGED_USERS_SQL),
    "geo_distribution": (rankings.geo_distribution_job, rankings.GEO_DISTRIBUTION_SQL),
    "demographic_distribution": (rankings.demographic_distribution_job, rankings.DEMOGRAPHIC_DISTRIBUTION_SQL),
    "value_distribution": (rankings.value_distribution_job, rankings.VALUE_DISTRIBUTION_SQL),
    "visitor_distributions": (rankings.visitor_distributions_job, rankings.VISITOR_DISTRIBUTIONS_SQL),
    "segment_box_stats": (rankings.segment_box_stats_job, rankings.SEGMENT_BOX_STATS_SQL),
    "conversions_over_time": (timeseries.conversions_over_time_job, timeseries.CONVERSIONS_OVER_TIME_SQL),
    "activity_over_time": (timeseries.activity_over_time_job, timeseries.ACTIVITY_OVER_TIME_SQL),
    "conversion_trend": (timeseries.conversion_trend_job, timeseries.CONVERSION_TREND_SQL),
    "new_vs_returning_over_time": (timeseries.new_vs_returning_over_time_job, timeseries.NEW_VS_RETURNING_OVER_TIME_SQL),
    "filter_date_range": (filters.filter_date_range_job, filters.FILTER_DATE_RANGE_SQL),
    "filter_exact": (filters.filter_exact_job, filters.FILTER_EXACT_SQL),
    "filter_demographics": (filters.filter_demographics_job, filters.FILTER_DEMOGRAPHICS_SQL),
    "segment_coverage": (filters.segment_coverage_job, filters.SEGMENT_COVERAGE_SQL),
    "visitor_segment_filter": (filters.visitor_segment_filter_job, filters.VISITOR_SEGMENT_FILTER_SQL),
    "facet_options": (filters.facet_options_job, filters.FACET_OPTIONS_SQL),
    "visitor_facet_options": (filters.visitor_facet_options_job, filters.VISITOR_FACET_OPTIONS_SQL),
    "date_bounds": (filters.date_bounds_job, filters.DATE_BOUNDS_SQL),
    "parse_amounts": (cleaning.parse_amounts_job, cleaning.PARSE_AMOUNTS_SQL),
    "parse_compact_amounts": (cleaning.parse_compact_amounts_job, cleaning.PARSE_COMPACT_AMOUNTS_SQL),
    "coerce_timestamps": (cleaning.coerce_timestamps_job, cleaning.COERCE_TIMESTAMPS_SQL),
    "normalize_gender": (cleaning.normalize_gender_job, cleaning.NORMALIZE_GENDER_SQL),
    "url_domains": (cleaning.url_domains_job, cleaning.URL_DOMAINS_SQL),
    "composite_identity": (cleaning.composite_identity_job, cleaning.COMPOSITE_IDENTITY_SQL),
    "audit_trail": (catalog.audit_trail_job, catalog.AUDIT_TRAIL_SQL),
    "member_scope": (catalog.member_scope_job, catalog.MEMBER_SCOPE_SQL),
    "recent_uploads": (catalog.recent_uploads_job, catalog.RECENT_UPLOADS_SQL),
    "latest_settings": (catalog.latest_settings_job, catalog.LATEST_SETTINGS_SQL),
    "purge_workspaces": (catalog.purge_workspaces_job, catalog.PURGE_WORKSPACES_SQL),
    "current_dataset_rows": (datasets.current_dataset_rows_job, datasets.CURRENT_DATASET_ROWS_SQL),
    "conversion_rate": (datasets.conversion_rate_job, datasets.CONVERSION_RATE_SQL),
    "visitors_vs_buyers_daily": (datasets.visitors_vs_buyers_daily_job, datasets.VISITORS_VS_BUYERS_DAILY_SQL),
    "dataset_status": (datasets.dataset_status_job, datasets.DATASET_STATUS_SQL),
    "audience_index": (audience.audience_index_job, audience.AUDIENCE_INDEX_SQL),
    "table_view": (preview.table_view_job, preview.TABLE_VIEW_SQL),
    "preview_page": (preview.preview_page_job, preview.PREVIEW_PAGE_SQL),
}
