"""Default run parameters for the predefined queries."""

from datetime import datetime

RUN_TIME = datetime(2025, 6, 15, 12)
RUN_DATE = RUN_TIME.date()
STORE = 6279
SEED = 42
