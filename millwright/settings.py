"""Default parameters. Every job that uses one also accepts it as an argument."""

from dataclasses import asdict, dataclass
from datetime import date, timedelta


@dataclass(frozen=True)
class Limits:
    """Sensor thresholds above which a reading is a potential fault, in °C, mm/s and PSI."""

    temperature: float = 90.0
    vibration: float = 4.0
    pressure: float = 150.0

    def by_channel(self) -> dict[str, float]:
        return asdict(self)


THRESHOLD_CHANNELS = tuple(Limits().by_channel())
CHANNELS = (*THRESHOLD_CHANNELS, "rpm")

# The reporting calendar. Reports describe the fleet as of the start of REPORTING_DAY. Models are
# trained on data before HOLDOUT_START and evaluated on data from that date onward.
PERIOD_START = date(2024, 2, 5)
HOLDOUT_START = date(2024, 3, 18)
REPORTING_DAY = date(2024, 4, 8)
PERIOD_WEEKS = (REPORTING_DAY - PERIOD_START).days // 7
LAST_WEEK_START = REPORTING_DAY - timedelta(weeks=1)

# Durations in seconds.
HOUR = 3600
DAY = 24 * HOUR
WEEK = 7 * DAY
