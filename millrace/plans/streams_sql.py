"""Reference SQL for the streaming queries, whose final results match a batch run over all input."""

from millrace.plans.aggregates_sql import WORD_AND_LINE_COUNTS
from millrace.plans.citations_sql import CURRENT_KEYWORDS
from millrace.plans.graphs_sql import PARITY_OF_BRIDGES
from millrace.plans.measurements_sql import (
    BASELINE_AND_LATEST_WEIGHT,
    WEIGHT_CHANGE_FROM_BASELINE,
)
from millrace.plans.orders_sql import DAILY_CHANGE_TOTALS, MERGED_ORDERS

STREAM_WORD_COUNT = WORD_AND_LINE_COUNTS
STREAM_WEIGHT_BASELINES = BASELINE_AND_LATEST_WEIGHT
STREAM_WEIGHT_CHANGE = WEIGHT_CHANGE_FROM_BASELINE
STREAM_ORDERS_UPSERT = MERGED_ORDERS
STREAM_ORDERS_DAILY_TOTALS = DAILY_CHANGE_TOTALS
STREAM_CITATION_KEYWORDS = CURRENT_KEYWORDS
STREAM_EULER_CLASSIFICATION = PARITY_OF_BRIDGES
