"""Anomaly scoring based on the deviation of daily revenue from its mean over a window frame."""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.functions.money import from_cents, percent, ratio, rounded_ratio

SPIKE, DROP, NORMAL = "SPIKE", "DROP", "NORMAL"

# By default, a day is anomalous if it deviates more than 7% from the mean of the latest seven totals.
WINDOW_ROWS = 7
THRESHOLD_PCT = 7


@dataclass(frozen=True)
class AnomalyRule:
    """Baseline window size (including the current day) and deviation threshold for anomaly detection."""

    window_rows: int = WINDOW_ROWS
    threshold_pct: float = THRESHOLD_PCT

    def __post_init__(self):
        if self.window_rows < 1 or self.threshold_pct < 0:
            raise ValueError(
                f"A rule needs at least one row and a threshold of at least 0: {self}"
            )


DEFAULT_ANOMALY_RULE = AnomalyRule()


@dataclass(frozen=True)
class Comparison:
    """Comparison of an amount with the mean of a window frame.

    The mean is stored as a sum in cents and a row count, so classification uses exact arithmetic
    and every metric is rounded at most once.
    """

    cents: Column
    frame_cents: Column
    frame_rows: Column

    @classmethod
    def of_columns(cls) -> "Comparison":
        """Build a comparison from the ``cents``, ``frame_cents`` and ``frame_rows`` columns."""
        return cls(F.col("cents"), F.col("frame_cents"), F.col("frame_rows"))

    @property
    def scaled_excess(self) -> Column:
        """The amount minus the mean in cents, multiplied by the frame's row count."""
        return self.cents * self.frame_rows - self.frame_cents

    def baseline(self) -> Column:
        """Return the unrounded mean, or null for an empty frame."""
        return ratio(self.frame_cents, self.frame_rows * 100)

    def excess(self) -> Column:
        """Return the amount minus the unrounded mean."""
        return ratio(self.scaled_excess, self.frame_rows * 100)

    def deviation(self) -> Column:
        """Return the unrounded percentage deviation from the mean, or null if the mean is 0."""
        return percent(self.scaled_excess.cast("double"), self.frame_cents)

    def rounded_baseline(self) -> Column:
        """Return the mean rounded to cents."""
        return from_cents(rounded_ratio(self.frame_cents, self.frame_rows))

    def rounded_deviation(self) -> Column:
        """Return the percentage deviation rounded to four decimal places."""
        return (
            rounded_ratio(self.scaled_excess, self.frame_cents, places=6) * 100
        ).cast("decimal(28,4)")

    def direction(self, threshold_pct: float = THRESHOLD_PCT) -> Column:
        """Return 1 or -1 for a deviation strictly beyond the threshold, or 0 if it is within it or undefined."""
        return self._judge(threshold_pct, above=1, below=-1, within=0)

    def label(self, threshold_pct: float = THRESHOLD_PCT) -> Column:
        """Return the ``direction`` as a SPIKE, DROP or NORMAL label."""
        return self._judge(threshold_pct, above=SPIKE, below=DROP, within=NORMAL)

    def _judge(
        self, threshold_pct: float, *, above: object, below: object, within: object
    ) -> Column:
        threshold = (
            int(threshold_pct)
            if threshold_pct % 1 == 0
            else Decimal(str(threshold_pct))
        )
        excess = self.scaled_excess * F.signum(self.frame_cents).cast("int")
        abs_frame_cents = F.abs(self.frame_cents)
        # Use longs for speed, falling back to decimals when the multiplication overflows.
        exceeds_threshold = F.coalesce(
            F.try_multiply(F.abs(excess), F.lit(100))
            > F.try_multiply(abs_frame_cents, F.lit(threshold)),
            F.abs(excess).cast("decimal(20,0)") * 100
            > abs_frame_cents.cast("decimal(20,0)") * threshold,
        )
        return F.when(
            exceeds_threshold, F.when(excess > 0, above).otherwise(below)
        ).otherwise(within)
