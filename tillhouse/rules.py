"""Business constants and thresholds shared by all jobs."""

from dataclasses import dataclass
from datetime import date

# Order and item statuses, matched exactly as spelled here.
PROCESSING = "Processing"
SHIPPED = "Shipped"
COMPLETE = "Complete"
RETURNED = "Returned"
CANCELLED = "Cancelled"
STATUSES = (PROCESSING, SHIPPED, COMPLETE, RETURNED, CANCELLED)

# Logistics reports write off returns only; customer and finance reports also write off cancellations.
RETURNS = (RETURNED,)
RETURNS_AND_CANCELLATIONS = (RETURNED, CANCELLED)

# Segment labels as shown in BI dashboards.
NO_PURCHASE = "Sem compra"
ACTIVE = "Ativo"
AT_RISK = "Em risco"
CHURNED = "Churn"
NEW = "Novo"
RETURNING = "Recorrente"
RECENCY_SEGMENTS = (ACTIVE, AT_RISK, CHURNED)

# Age band lower bounds and labels. Gold tables use plain ASCII labels.
AGE_BAND_FLOORS = (18, 26, 36, 46, 61)
SILVER_AGE_BANDS = ("Não informado", "18–25", "26–35", "36–45", "46–60", "60+")
GOLD_AGE_BANDS = ("Nao informado", "18-25", "26-35", "36-45", "46-60", "60+")

# Default reporting dates: the day of the full extract, and the day after its change feeds end.
EXTRACT_DATE = date(2025, 7, 1)
FEED_END_DATE = date(2025, 8, 1)
# Models are trained on data before this date and tested on the rest.
BACKTEST_START = date(2025, 1, 1)


@dataclass(frozen=True)
class Rules:
    """Configurable business thresholds. Floors are the lower bounds of each label after the first."""

    late_after_days: int = 3
    active_days: int = 30
    churn_days: int = 90
    min_age: int = 0
    max_age: int = 120
    frequency_floors: tuple[int, ...] = (2, 3, 5)
    frequency_labels: tuple[str, ...] = (
        "Compra unica",
        "Ocasional",
        "Recorrente",
        "Muito recorrente",
    )
    value_floors: tuple[float, ...] = (50, 200, 500)
    value_labels: tuple[str, ...] = (
        "Baixo valor",
        "Medio valor",
        "Alto valor",
        "Premium",
    )

    def __post_init__(self) -> None:
        if not 0 <= self.active_days <= self.churn_days:
            raise ValueError("active_days must lie between 0 and churn_days")
        for floors, labels in (
            (self.frequency_floors, self.frequency_labels),
            (self.value_floors, self.value_labels),
        ):
            if list(floors) != sorted(set(floors)) or len(labels) != len(floors) + 1:
                raise ValueError(
                    f"The labels {labels} need one rising floor each after the first, not {floors}"
                )


DEFAULT_RULES = Rules()
