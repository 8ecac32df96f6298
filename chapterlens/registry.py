"""Every query of the library by name, for the command-line runner.

Each value is a function of ``(spark, data_dir)`` returning a DataFrame.
"""

from __future__ import annotations

from chapterlens.plans import checks, daily, exchange, insights, jobs, nightly, readers, report
from chapterlens.streaming import queries as streaming

QUERIES = {
    "ingest_read_log": daily.ingest_read_log,
    "ingest_catalog": report.ingest_catalog,
    "ingest_visits": daily.ingest_visits,
    "select_event_fields": daily.select_event_fields,
    "select_book_attrs": report.select_book_attrs,
    "normalize_reads": daily.normalize_reads,
    "classify_reads": daily.classify_reads,
    "classify_billing": daily.classify_billing,
    "valid_reads": daily.valid_reads,
    "valid_visits": daily.valid_visits,
    "slice_reads": daily.slice_reads,
    "map_app_keys": daily.map_app_keys,
    "union_logs": daily.union_logs,
    "daily_active_users": daily.daily_active_users,
    "app_totals": daily.app_totals,
    "category_totals": daily.category_totals,
    "category_grid": daily.category_grid,
    "daily_revenue": daily.daily_revenue,
    "revenue_per_dau": daily.revenue_per_dau,
    "category_revenue_share": daily.category_revenue_share,
    "metric_rows": daily.metric_rows,
    "daily_summary": daily.daily_summary,
    "label_apps": daily.label_apps,
    "name_providers": report.name_providers,
    "latest_snapshot": report.latest_snapshot,
    "catalog_by_app": report.catalog_by_app,
    "enrich_reads": report.enrich_reads,
    "book_areas": report.book_areas,
    "book_read_sets": report.book_read_sets,
    "book_stats": report.book_stats,
    "book_detail": report.book_detail,
    "audience_bands": report.audience_bands,
    "band_shares": report.band_shares,
    "order_bands": report.order_bands,
    "provider_stats": report.provider_stats,
    "provider_shares": report.provider_shares,
    "top_books": report.top_books,
    "top_providers": report.top_providers,
    "reading_report": report.reading_report,
    "book_value_job": jobs.book_value_job,
    "daily_read_job": jobs.daily_read_job,
    "publish_days": jobs.publish_days,
    "export_summary": exchange.export_summary,
    "import_summary": exchange.import_summary,
    "export_book_detail": exchange.export_book_detail,
    "import_book_detail": exchange.import_book_detail,
    "export_book_value": exchange.export_book_value,
    "import_book_value": exchange.import_book_value,
    "book_profile": checks.book_profile,
    "read_log_validation": checks.read_log_validation,
    "catalog_quality": checks.catalog_quality,
    "unmapped_app_keys": checks.unmapped_app_keys,
    "billing_disagreement": checks.billing_disagreement,
    "uncatalogued_reads": checks.uncatalogued_reads,
    "late_reads": checks.late_reads,
    "approx_daily_active_users": checks.approx_daily_active_users,
    "approx_category_totals": checks.approx_category_totals,
    "approx_provider_stats": checks.approx_provider_stats,
    "approx_period_readers": checks.approx_period_readers,
    "reader_retention": daily.reader_retention,
    "book_completion": daily.book_completion,
    "weekly_active_users": daily.weekly_active_users,
    "nightly_report_job": nightly.nightly_report_job,
    "reading_sessions": readers.reading_sessions,
    "visit_conversion": readers.visit_conversion,
    "link_readers": readers.link_readers,
    "catalog_history": readers.catalog_history,
    "also_read_books": insights.also_read_books,
    "period_readers": insights.period_readers,
    "log_day_alerts": insights.log_day_alerts,
    "paid_after_free": insights.paid_after_free,
    "audience_cube": insights.audience_cube,
    "shareable_logs": exchange.shareable_logs,
    "reader_recommendations": insights.reader_recommendations,
    "audience_overlap": insights.audience_overlap,
    "reading_quantiles": insights.reading_quantiles,
    "chapter_survival": insights.chapter_survival,
    "value_breaks": insights.value_breaks,
    "book_sequences": insights.book_sequences,
    "reader_return_forecast": insights.reader_return_forecast,
}
