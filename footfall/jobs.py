"""Every runnable job by name, for the command line and for schedulers."""

from __future__ import annotations

from footfall.plans import (
    classify, compare, fraud, labels, recommend, shop, site_pages, subscriber_history, subscriber_trends, subscribers, visits, weblog)
from footfall.streaming import shop_stream, shopper_state

JOBS = {
    # web-log profiling, cleaning and canonical URLs
    "weblog_overview": weblog.weblog_overview,
    "weblog_duplicate_counts": weblog.weblog_duplicate_counts,
    "page_type_counts": weblog.weblog_page_type_counts,
    "page_type_pattern_counts": weblog.weblog_page_type_pattern_counts,
    "url_click_counts": weblog.weblog_url_click_counts,
    "top_clicked_urls": weblog.weblog_top_clicked_urls,
    "user_visit_histogram": weblog.weblog_user_visit_histogram,
    "url_visit_histogram": weblog.weblog_url_visit_histogram,
    "dynamic_url_share": weblog.weblog_dynamic_url_share,
    "dynamic_url_samples": weblog.weblog_dynamic_url_samples,
    "repeat_page_users": weblog.weblog_repeat_page_users,
    "weblog_dirty_profile": weblog.weblog_dirty_profile,
    "paginated_url_counts": weblog.weblog_paginated_url_counts,
    "paginated_visit_count": weblog.weblog_paginated_visit_count,
    "weblog_clean_job": weblog.weblog_clean_job,
    "weblog_topic_slice": weblog.weblog_topic_slice,
    "min_activity_users": weblog.weblog_min_activity_users,
    "user_histories": weblog.weblog_user_histories,
    "weblog_canonicalize_job": weblog.weblog_canonicalize_job,
    "weblog_daily_traffic": weblog.weblog_daily_traffic,
    "weblog_category_slice": weblog.weblog_category_slice,
    "related_pages_job": site_pages.related_pages_job,
    "page_rank_job": site_pages.page_rank_job,
    "frequent_page_paths": site_pages.frequent_page_paths,
    "visitor_reach_job": site_pages.visitor_reach_job,
    "weblog_session_job": visits.weblog_session_job,
    "gbk_visit_log_export": weblog.exported_visits,
    # recommenders
    "item_cosine_similarity": recommend.item_cosine_similarity,
    "nearest_item": recommend.nearest_item,
    "user_item_incidence": recommend.user_item_incidence,
    "weblog_item_cf_job": recommend.weblog_item_cf_job,
    "dense_id_dictionary": recommend.dense_id_dictionary,
    "encode_interactions": recommend.encode_interactions,
    "user_click_share": recommend.user_click_share,
    "returning_user_visits": recommend.returning_user_visits,
    "visit_ratings": recommend.visit_ratings,
    "weblog_als_job": recommend.weblog_als_job,
    "als_rmse": recommend.als_rmse,
    "decode_recommendations": recommend.all_user_recommendations,
    "recommender_comparison_job": compare.recommender_comparison_job,
    "als_grid_search": recommend.als_grid_search,
    "user_baskets": recommend.user_baskets,
    "frequent_itemsets": recommend.frequent_url_sets,
    "closed_url_sets": recommend.closed_url_sets,
    "association_rules": recommend.url_association_rules,
    "rule_recommendations": recommend.rule_recommendations,
    # subscribers
    "column_value_profile": subscribers.column_value_profile,
    "subscriber_duplicate_counts": subscribers.subscriber_duplicate_counts,
    "blank_key_counts": subscribers.blank_key_counts,
    "multi_record_subscribers": subscribers.multi_record_subscribers,
    "viewing_duration_range": subscribers.viewing_duration_range,
    "idle_viewing_count": subscribers.idle_viewing_count,
    "inverted_interval_count": subscribers.inverted_interval_count,
    "clean_orders": subscribers.clean_orders_job,
    "clean_bills": subscribers.clean_bills_job,
    "clean_subscribers": subscribers.clean_subscribers_job,
    "clean_status_events": subscribers.clean_status_events_job,
    "clean_viewing": subscribers.clean_viewing_job,
    "subscriber_clean_job": subscribers.subscriber_clean_job,
    "active_tv_subscribers": subscribers.active_tv_subscribers_job,
    "average_monthly_bill": subscribers.average_monthly_bill_job,
    "daily_viewing_hours": subscribers.daily_viewing_hours_job,
    "subscriber_churn_job": subscriber_trends.subscriber_churn_job,
    "channel_duration_quantiles": subscriber_trends.channel_duration_quantiles,
    "channel_audience_job": subscriber_trends.channel_audience_job,
    "viewing_status_job": subscriber_history.viewing_status_job,
    "subscriber_survival_job": subscriber_history.subscriber_survival_job,
    "revenue_bridge_job": subscriber_history.revenue_bridge_job,
    "label_consume_content": labels.label_consume_content,
    "label_tv_spend": labels.label_tv_spend,
    "label_broadband_spend": labels.label_broadband_spend,
    "label_offer_name": labels.label_offer_name,
    "label_broadband_product": labels.label_broadband_product,
    "label_service_brand": labels.label_service_brand,
    "label_tv_tenure": labels.label_tv_tenure,
    "label_broadband_tenure": labels.label_broadband_tenure,
    "subscriber_profile": labels.subscriber_profile,
    "retained_subscribers": labels.retained_subscribers_job,
    "retention_target": labels.retention_target_job,
    "retention_dataset": labels.retention_dataset,
    "retention_svm": classify.retention_svm,
    "retention_svm_accuracy": classify.retention_svm_accuracy,
    # ad fraud
    "ad_drop_columns": fraud.ad_drop_columns,
    "ad_time_slices": fraud.ad_time_slices,
    "ad_cookie_ip_hits": fraud.ad_cookie_ip_hits,
    "ad_cookies_per_ip": fraud.ad_cookies_per_ip,
    "ad_subnet16_hits": fraud.ad_subnet16_hits,
    "ad_subnet24_hits": fraud.ad_subnet24_hits,
    "ad_feature_table": fraud.ad_feature_table,
    "ad_feature_append_job": fraud.ad_feature_append_job,
    "minmax_scale_features": classify.minmax_scale_features,
    "index_labels": classify.index_labels,
    "index_categorical_features": classify.index_categorical_features,
    "fraud_decision_tree": classify.fraud_decision_tree,
    "fraud_random_forest": classify.fraud_random_forest,
    "classification_metrics": classify.classification_metrics,
    "confusion_matrix": classify.confusion_matrix,
    "fraud_tree_metrics": classify.fraud_tree_metrics,
    # shop events and streams
    "shop_parse_events": shop.shop_parse_events,
    "shop_ratings": shop.shop_ratings,
    "shop_conversion_funnel": shop.shop_conversion_funnel,
    "shop_als_train_job": shop.shop_als_train_job,
    "shop_als_check_job": shop.shop_als_check_job,
    "shop_stream_ingest": shop_stream.shop_stream_ingest,
    "stream_daily_sales": shop_stream.stream_daily_sales,
    "stream_daily_visits": shop_stream.stream_daily_visits,
    "stream_store_sales": shop_stream.stream_store_sales,
    "stream_top_items": shop_stream.stream_top_items,
    "stream_sliding_ratings": shop_stream.stream_sliding_ratings,
    "shop_dashboard_stream_job": shop_stream.shop_dashboard_stream_job,
    "shop_cart_stream_job": shopper_state.shop_cart_stream_job,
    "stream_shop_visits": shopper_state.stream_shop_visits,
    "stream_recommendations": shop_stream.stream_recommendations,
    "stream_model_rmse": shop_stream.stream_model_rmse,
}
