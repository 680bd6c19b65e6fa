"""Validation rules and study constants for accident reports."""

from dataclasses import dataclass

from crashsift.errors import InputError

# Columns required by the study.
STUDY_COLUMNS = ("datetime_pst", "severity", "x", "y", "collision_type")

# Severity labels, from least to most severe.
SEVERITIES = ("Property", "Injury", "Fatal")

# Collision types in alphabetical order, and the label for reports with no stated type.
COLLISION_TYPES = (
    "Angle Impact",
    "Head-On",
    "Hit Object",
    "Multiple",
    "Rear-End",
    "Self-Accident",
    "Side Swipe",
)
UNSTATED = "No Collision Stated"

# Inclusive longitude and latitude bounds of the road.
X_RANGE = (120.96, 121.08)
Y_RANGE = (14.51, 14.68)

# Time-of-day bins as half-open hour ranges: [start, end).
TIME_BINS = {
    "Night (0-6)": (0, 6),
    "Morning (6-12)": (6, 12),
    "Afternoon (12-18)": (12, 18),
    "Evening (18-24)": (18, 24),
}

# Road user categories for a report's fatality and injury counts.
ROAD_USERS = ("driver", "passenger", "pedestrian", "uncategorized")

# Offset of local time from UTC.
UTC_OFFSET_HOURS = 8

HOURS = tuple(range(24))
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# Default random seed for splits, folds, sampling and initialization.
SEED = 42


@dataclass(frozen=True)
class StudyRules:
    """Validation settings; override the defaults to validate another road's reports.

    With ``free_form_times``, any parseable timestamp is accepted, even in a non-standard format.
    """

    severities: tuple[str, ...] = SEVERITIES
    collision_types: tuple[str, ...] = COLLISION_TYPES
    unstated: str = UNSTATED
    x_range: tuple[float, float] = X_RANGE
    y_range: tuple[float, float] = Y_RANGE
    free_form_times: bool = False

    def __post_init__(self) -> None:
        if any(
            len(pair) != 2 or not pair[0] <= pair[1]
            for pair in (self.x_range, self.y_range)
        ):
            raise InputError("the bounds of each axis are a lower and an upper limit")

    def require_study_labels(self) -> None:
        """Raise if these rules allow labels that the study's tables and models do not support."""
        unknown = {*self.severities} - {*SEVERITIES} | {*self.stated_types} - {
            *COLLISION_TYPES
        }
        if unknown:
            raise InputError(
                f"only validation takes other labels: {', '.join(sorted(unknown))}"
            )

    @property
    def stated_types(self) -> tuple[str, ...]:
        """The collision types of clean reports, excluding any type configured as ``unstated``."""
        return tuple(name for name in self.collision_types if name != self.unstated)

    @property
    def allowed_types(self) -> tuple[str, ...]:
        """The collision types plus the unstated label, which is valid but not used in analysis."""
        return (*self.collision_types, self.unstated)


DEFAULT_RULES = StudyRules()
