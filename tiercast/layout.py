"""Column layout of a classification table, with predefined layouts for the phone datasets."""

from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

from tiercast.functions.values import all_finite, column

DEFAULT_SEED = 42
DEFAULT_VALIDATION_FRACTION = 0.2
ID_COLUMN = "id"


@dataclass(frozen=True)
class Layout:
    """The numeric feature columns in training order, the target column and its allowed class labels.

    Class labels are integers or strings. If ``features`` or ``classes`` is empty, jobs that read CSV files infer it
    from the files.
    """

    features: tuple[str, ...] = ()
    target: str = "price_range"
    classes: tuple[int, ...] | tuple[str, ...] = ()

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.features, self.target)

    @property
    def has_number_classes(self) -> bool:
        return bool(self.classes) and not isinstance(self.classes[0], str)

    def allows(self, label: Column) -> Column:
        """Return whether the label is allowed. Null never is; any other label is if ``classes`` is empty."""
        return (
            coalesce(label.isin(*self.classes), lit(False))
            if self.classes
            else label.isNotNull()
        )

    def with_features_among(self, column_names: Iterable[str]) -> "Layout":
        """Return a copy that uses the given columns as features, excluding the target and ID columns."""
        return replace(
            self,
            features=tuple(
                name for name in column_names if name not in (self.target, ID_COLUMN)
            ),
        )

    def is_usable(self, df: DataFrame) -> Column:
        """Return whether a row is valid for training: every feature is finite and the label is allowed."""
        return all_finite(df, self.features) & self.allows(column(self.target))

    def usable(self, df: DataFrame) -> DataFrame:
        return df.filter(self.is_usable(df))


INFERRED_LAYOUT = Layout()
PHONE_LAYOUT = Layout(
    features=(
        "battery_power",
        "blue",
        "clock_ghz",
        "twin_sim",
        "front_cam",
        "lte",
        "int_memory",
        "depth_mm",
        "mobile_wt",
        "n_cores",
        "rear_cam",
        "px_height",
        "px_width",
        "ram",
        "screen_h",
        "screen_w",
        "talk_hours",
        "nfc",
        "touch",
        "gsm",
    ),
    classes=(0, 1, 2, 3),
)
# Shop catalogue exports use their own market segment labels, so the classes are not fixed.
CATALOGUE_LAYOUT = Layout(PHONE_LAYOUT.features, "segment")

# The phone features whose distributions are reported in detail.
MAIN_FEATURES = (
    "ram",
    "battery_power",
    "int_memory",
    "px_height",
    "px_width",
    "mobile_wt",
    "n_cores",
)
