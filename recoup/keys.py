"""Key columns that define the grain of each entity used by the jobs."""

# One app on one platform.
APP_PLATFORM_KEYS = ("app_name", "platform")

# Daily install cohort per market tier; the grain for learning from historical data.
COHORT_KEYS = ("install_date", "app_name", "platform", "tier")

# Daily install cohort per ad network.
NETWORK_COHORT_KEYS = ("install_date", "app_name", "platform", "source")

# Weekly cohort per tier; the grain of growth targets.
TARGET_KEYS = ("install_week", "app_name", "platform", "tier")

# Weekly cohort across all tiers; the grain of curve extrapolation.
CURVE_KEYS = ("install_week", "platform", "app_name")

# A named campaign on one ad network.
CAMPAIGN_KEYS = ("app_name", "platform", "source", "campaign")

# A media buy: one campaign on one day in one tier.
BUY_KEYS = (*COHORT_KEYS, "source", "campaign")

# A media buy with its manually maintained labels.
LABELLED_BUY_KEYS = (*BUY_KEYS, "campaign_type", "network_group")

# The report grain. A buy whose cost or installs differ between cohort ages yields several campaign cohorts.
CAMPAIGN_COHORT_KEYS = (*LABELLED_BUY_KEYS, "cost", "installs")

# One series from the attribution provider, using the provider's column names.
SERIES_KEYS = ("date", "app", "platform", "geo", "pid", "c")
