"""Maps every query with an exact result to its reference SQL."""

from eventweir.jobs.clicks import counts, sessions
from eventweir.jobs.clicks import plain_sql as clicks_sql
from eventweir.jobs.listings import live_prices, prices
from eventweir.jobs.listings import plain_sql as listings_sql
from eventweir.jobs.logins import abuse, failures, live_failures
from eventweir.jobs.logins import plain_sql as logins_sql
from eventweir.jobs.marketing import ads, attribution, channels, gate
from eventweir.jobs.marketing import plain_sql as marketing_sql
from eventweir.jobs.payments import live_receipts, orders, receipts
from eventweir.jobs.payments import plain_sql as payments_sql
from eventweir.jobs.quality import delays, feeds
from eventweir.jobs.quality import plain_sql as quality_sql
from eventweir.jobs.residents import ages
from eventweir.jobs.residents import plain_sql as residents_sql
from eventweir.jobs.sensors import (
    alerts,
    arrivals,
    custom_functions,
    disorder,
    exports,
    live_rolling,
    readings,
    revisions,
    rolling,
    routing,
    silence,
    stores,
    topics,
    windows,
)
from eventweir.jobs.sensors import plain_sql as sensors_sql
from eventweir.jobs.shop import funnel, item_rankings, live_rankings, messages, visitors
from eventweir.jobs.shop import plain_sql as shop_sql
from eventweir.jobs.traffic import live_pages, pages, requests, visits
from eventweir.jobs.traffic import plain_sql as traffic_sql
from eventweir.jobs.words import plain_sql as words_sql
from eventweir.jobs.words import totals

TABLE_QUERIES = {
    item_rankings.hot_items: shop_sql.HOT_ITEMS,
    item_rankings.item_view_counts: shop_sql.ITEM_VIEW_COUNTS,
    item_rankings.hot_items_report: shop_sql.HOT_ITEMS_REPORT,
    item_rankings.hot_items_rank_changes: shop_sql.HOT_ITEMS_RANK_CHANGES,
    item_rankings.hot_items_by_category: shop_sql.HOT_ITEMS_BY_CATEGORY,
    messages.behavior_record_decode: shop_sql.BEHAVIOR_RECORDS,
    messages.behavior_topic_publish: shop_sql.BEHAVIOR_MESSAGES,
    visitors.unique_visitors: shop_sql.UNIQUE_VISITORS,
    funnel.view_to_buy_funnel: shop_sql.VIEW_TO_BUY_FUNNEL,
    requests.access_log_ingest: traffic_sql.ACCESS_LOG_LINES,
    pages.page_view_counts: traffic_sql.PAGE_VIEW_COUNTS,
    pages.hot_pages: traffic_sql.HOT_PAGES,
    pages.hot_pages_report: traffic_sql.HOT_PAGES_REPORT,
    pages.late_page_requests: traffic_sql.LATE_PAGE_REQUESTS,
    pages.page_count_revisions: traffic_sql.PAGE_COUNT_REVISIONS,
    visits.web_visits: traffic_sql.WEB_VISITS,
    ads.ad_click_cap: marketing_sql.CAPPED_AD_CLICKS,
    ads.ad_click_blacklist: marketing_sql.AD_CLICK_BLACKLIST,
    failures.login_failure_windows: logins_sql.FAILURE_WINDOWS,
    failures.login_consecutive_failures: logins_sql.CONSECUTIVE_FAILURES,
    failures.login_failure_episodes: logins_sql.FAILURE_EPISODES,
    failures.login_takeover_pattern: logins_sql.TAKEOVERS,
    abuse.abuse_watchlist: logins_sql.ABUSE_WATCHLIST,
    abuse.login_abuse_rings: logins_sql.ABUSE_RINGS,
    orders.order_timeouts: payments_sql.ORDER_TIMEOUTS,
    orders.order_settlement: payments_sql.ORDER_SETTLEMENTS,
    receipts.payment_reconcile: payments_sql.RECONCILED_PAYMENTS,
    receipts.payment_reconcile_by_id: payments_sql.RECONCILED_PAYMENTS_BY_ID,
    receipts.payment_interval_join: payments_sql.PAYMENT_RECEIPT_PAIRS,
    counts.click_tumbling_counts: clicks_sql.TUMBLING_COUNTS,
    counts.click_hopping_counts: clicks_sql.HOPPING_COUNTS,
    counts.click_arrival_counts: clicks_sql.ARRIVAL_COUNTS,
    sessions.click_sessions: clicks_sql.SESSIONS,
    prices.listing_range_max: listings_sql.MAX_PRICE_OVER_PERIOD,
    prices.listing_rows_max: listings_sql.MAX_PRICE_OVER_ROWS,
    prices.listing_cumulative_max: listings_sql.MAX_PRICE_SO_FAR,
    readings.sensor_sql_view: sensors_sql.FIRST_SENSOR_TEMPERATURES,
    custom_functions.sensor_id_hash: sensors_sql.ID_HASHES,
    custom_functions.sensor_id_split: sensors_sql.ID_PIECES,
    custom_functions.sensor_average: sensors_sql.AVERAGES,
    rolling.sensor_rolling_reduce: sensors_sql.LOWEST_SO_FAR,
    rolling.sensor_rolling_max_by: sensors_sql.HOTTEST_SO_FAR,
    rolling.sensor_count_windows: sensors_sql.COUNT_WINDOWS,
    rolling.sensor_average_changelog: sensors_sql.AVERAGE_CHANGELOG,
    rolling.sensor_top_values: sensors_sql.TOP_TEMPERATURES,
    windows.sensor_tumbling_stats: sensors_sql.TUMBLING_STATS,
    windows.sensor_moving_average: sensors_sql.MOVING_AVERAGES,
    windows.sensor_arrival_sliding_min: sensors_sql.ARRIVAL_SLIDING_MINIMA,
    windows.window_apply_outliers: sensors_sql.OUTLIERS,
    disorder.sensor_lateness_audit: sensors_sql.LATENESS_AUDIT,
    disorder.sensor_window_spans: sensors_sql.WINDOW_SPANS,
    alerts.sensor_value_jumps: sensors_sql.VALUE_JUMPS,
    alerts.sensor_sustained_rise: sensors_sql.SUSTAINED_RISES,
    routing.sensor_split_select: sensors_sql.SELECTED_READINGS,
    exports.sensor_sorted_export: sensors_sql.HOTTEST_FIRST,
    exports.sensor_csv_table_insert: sensors_sql.CSV_TABLE_ROWS,
    attribution.ad_purchase_attribution: marketing_sql.CREDITED_PURCHASES,
    rolling.table_aggregate_top_values: sensors_sql.TOP_TEMPERATURES,
    ages.resident_rolling_min: residents_sql.YOUNGEST_SO_FAR,
    totals.word_count: words_sql.WORD_COUNTS_SQL,
    totals.running_word_count: words_sql.RUNNING_WORD_COUNTS_SQL,
    feeds.feed_quality_report: quality_sql.FEED_QUALITY,
    delays.watermark_delay_tradeoff: quality_sql.DELAY_LOSSES,
}

STREAM_QUERIES = {
    live_rankings.hot_items_topic_stream: shop_sql.HOT_ITEMS_FROM_TOPIC,
    live_rankings.hot_items_sql_retractions: shop_sql.HOT_ITEMS_AFTER_RETRACTIONS,
    visitors.unique_visitors_stream: shop_sql.UNIQUE_VISITORS,
    live_pages.hot_pages_revising_stream: traffic_sql.HOT_PAGES,
    channels.channel_counts_stream: marketing_sql.CHANNEL_COUNTS,
    ads.province_click_counts_stream: marketing_sql.PROVINCE_CLICK_COUNTS,
    gate.ad_click_gate_stream: marketing_sql.CLICK_VERDICTS,
    live_failures.login_consecutive_failures_stream: logins_sql.CONSECUTIVE_FAILURES,
    live_failures.login_failure_windows_stream: logins_sql.FAILURE_WINDOWS,
    live_failures.login_failure_episodes_stream: logins_sql.FAILURE_EPISODES,
    orders.order_timeouts_stream: payments_sql.ORDER_TIMEOUTS,
    live_receipts.payment_reconcile_stream: payments_sql.RECONCILED_PAYMENTS_IN_ORDER,
    live_receipts.payment_interval_join_stream: payments_sql.PAYMENT_RECEIPT_PAIRS,
    counts.click_tumbling_counts_stream: clicks_sql.TUMBLING_COUNTS,
    sessions.click_sessions_stream: clicks_sql.SESSIONS,
    live_prices.listing_range_max_stream: listings_sql.MAX_PRICE_OVER_PERIOD,
    live_prices.listing_rows_max_stream: listings_sql.MAX_PRICE_OVER_ROWS,
    live_prices.listing_cumulative_max_stream: listings_sql.MAX_PRICE_SO_FAR,
    live_rolling.sensor_rolling_reduce_stream: sensors_sql.LOWEST_SO_FAR,
    live_rolling.sensor_rolling_max_by_stream: sensors_sql.HOTTEST_SO_FAR,
    live_rolling.sensor_count_windows_stream: sensors_sql.COUNT_WINDOWS,
    live_rolling.sensor_average_changelog_stream: sensors_sql.AVERAGE_CHANGELOG,
    live_rolling.sensor_top_values_stream: sensors_sql.TOP_TEMPERATURES,
    live_rolling.sensor_moving_average_stream: sensors_sql.MOVING_AVERAGES,
    windows.sensor_tumbling_min_stream: sensors_sql.TUMBLING_MINIMA,
    disorder.sensor_window_spans_stream: sensors_sql.WINDOW_SPANS,
    alerts.sensor_value_jumps_stream: sensors_sql.VALUE_JUMPS,
    alerts.sensor_sustained_rise_stream: sensors_sql.SUSTAINED_RISES,
    arrivals.sensor_arrival_monitor_stream: sensors_sql.RISES_AND_MINIMA_BY_ARRIVAL,
    revisions.sensor_window_revisions_stream: sensors_sql.WINDOW_REVISIONS,
    silence.keyed_timer_silence_stream: sensors_sql.SILENCES,
    routing.sensor_side_output_stream: sensors_sql.ROUTED_READINGS,
    exports.sensor_file_sink_stream: sensors_sql.TIMED_READINGS,
    stores.sensor_latest_upsert: sensors_sql.LATEST_TEMPERATURES,
    stores.sensor_count_upsert: sensors_sql.COUNTS_OF_SHORT_IDS,
    topics.sensor_topic_ingest_stream: sensors_sql.TOPIC_READINGS,
    topics.sensor_topic_counts_stream: sensors_sql.TOPIC_COUNTS,
    ages.resident_rolling_min_stream: residents_sql.YOUNGEST_SO_FAR,
    totals.word_count_stream: words_sql.WORD_COUNTS_SQL,
    totals.running_word_count_stream: words_sql.RUNNING_WORD_COUNTS_SQL,
}
