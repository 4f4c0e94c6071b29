"""Standard parameters of the reports and jobs."""

# Inclusive day-key range of the store reports: 1998-11-28 .. 2001-12-24.
REPORT_START, REPORT_END = 2451146, 2452268
# Inclusive day-key range of the top-days report: 1999-08-03 .. 2000-12-18.
DAYS_START, DAYS_END = 2451392, 2451894
# Rows in a top-k / bottom-k report.
K = 10
# Least-sold items report: M items in each of the N top stores.
M, N = 3, 2
# Second period for period-over-period comparisons (the following year span).
PERIOD_B_START, PERIOD_B_END = 2452269, 2452640
# Market-basket minimum support (tickets) and rule confidence.
MIN_SUPPORT = 3
MIN_CONFIDENCE = 0.1
# Customer scoring reference day: the last sale day of the history.
AS_OF = 2452640
# Heavy-hitter frequency threshold and sampling fraction / seed.
PHI = 0.001
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 42
# Stock-outs: an item sells regularly on so many days; a gap counts beyond so many usual ones.
REGULAR_DAYS, STOCKOUT_GAPS = 10, 4
# Least-sold items per store when stores are compared.
SLOW_ITEMS = 100
# Item pairs of a state are on this share of its baskets, as 1 in so many, and on two at least.
AFFINITY_ONE_IN, AFFINITY_LEAST = 1000, 2
# Ranges that the revenue index is asked for: those of the reports, the whole history and its first 1,501 days.
INDEXED_RANGES = [(REPORT_START, REPORT_END), (DAYS_START, DAYS_END), (2450815, 2452815), (2450815, 2452315)]
# Customers of a closed store are followed for so many days before and after it closes.
MOVE_DAYS = 365
# Customers without a purchase in so many days before the latest sale are dormant.
DORMANT_DAYS = 1095
# The years whose revenue is compared: day keys of 1999 and 2000.
YEAR_BEFORE, YEAR_AFTER = (2451180, 2451544), (2451545, 2451910)
# Days of the next month in which a month's books are still open.
CLOSE_DAYS = 3
