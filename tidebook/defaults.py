"""Default reporting periods and thresholds. Each can be overridden through job parameters."""

from datetime import date

from tidebook.periods import Period

HISTORY = Period(date(2013, 7, 1), date(2014, 9, 30))
BALANCE_DAY = date(2014, 3, 1)
REPORT_MONTH = Period.month(2014, 8)

# Daily models train on the two months before the forecast horizon; record-level models use all prior history.
DAILY_TRAINING = Period(date(2014, 7, 1), date(2014, 8, 31))
RECORD_TRAINING = Period.through(date(2014, 8, 31))
HORIZON = Period.month(2014, 9)
BACKTEST_MONTHS = Period(date(2013, 10, 1), date(2014, 9, 30))
TUNING_TRAINING = Period.through(date(2014, 7, 31))
TUNING_VALIDATION = Period.month(2014, 8)

# A new load batch starts at midnight UTC on each of these days.
LOAD_CUTOFFS = (date(2014, 8, 1), date(2014, 9, 1))

MIN_ACTIVE_DAYS = 5
MIN_PURCHASE_DAYS = 10
TOP_RANKS = 3
N_SEGMENTS = 5
SIZE_BANDS = 10
HOLDOUT_WEIGHTS = (0.7, 0.3)
SEED = 42
