"""Default settings for the destination-ranking workflow."""

# Inactivity gap, in seconds (20 minutes), that separates two visits.
VISIT_GAP_SECS = 1200.0

# Fill value for events logged without an action.
MISSING_ACTION = "message_post"

# Default action mapping: each canonical action and the raw actions that it replaces.
ACTION_GROUPS = {
    "message_post": (
        "10",
        "11",
        "12",
        "15",
        "ajax_send_message",
        "multi_message",
        "multi_message_attributes",
        "update_message",
    ),
    "translate": (
        "ajax_google_translate",
        "ajax_google_translate_description",
        "ajax_google_translate_reviews",
    ),
    "photo": ("ajax_photo_widget", "ajax_photo_widget_form_iframe"),
    "reviews": ("review_news",),
    "search": ("search_results",),
    "photography": ("photography_update", "request_photography"),
    "views": ("view", "views"),
    "this_hosting_reviews": ("this_hosting_reviews", "this_hosting_reviews_3000"),
    "terms_and_conditions": ("terms", "terms_and_conditions"),
    "transaction_history": ("transaction_history", "transaction_history_paginated"),
    "travel_plans": ("travel_plans_current", "travel_plans_previous"),
}

# User table columns, in feature order.
NUMERIC_COLUMNS = ("age", "signup_flow")
CATEGORICAL_COLUMNS = (
    "gender",
    "signup_method",
    "language",
    "affiliate_channel",
    "affiliate_provider",
    "first_affiliate_tracked",
    "signup_app",
    "first_device_type",
    "first_browser",
)
LABEL_COLUMN = "country_destination"

# Feature selection: excluded features, the number to select, and candidate counts for tuning.
EXCLUDED_FEATURES = ("age",)
NUM_SELECTED_FEATURES = 150
FEATURE_COUNTS = (25, 50, 100, 150, 250)
# The variance of a binary indicator that is set for 80% of users.
MIN_VARIANCE = 0.16

# Ranking length, and the fixed ranking that the naive baseline predicts for every user.
TOP_K = 5
BASELINE_RANKING = ("NDF", "US", "other", "FR", "IT")

# Validation.
HOLDOUT_FRACTION = 0.1
NUM_FOLDS = 5
TRAINING_ROW_LIMIT = 20_000
SEED = 42

# Model hyperparameters and search grids.
PENALTY_C = 1.0
TREE_DEPTHS = (3, 5, 7, 9)
FOREST_TREES = 2000
FOREST_MAX_FEATURES = ("sqrt", "log2")
FOREST_MIN_LEAF = (20, 35, 50)
NUM_NEIGHBOURS = 12
