"""Load parameters: session, package, load type and effective time."""

import json
from dataclasses import dataclass, field
from datetime import UTC, datetime
from enum import StrEnum

from varve.layout import END_OF_TIME, START_OF_TIME


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def _to_naive_utc(timestamp: datetime) -> datetime:
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


class LoadType(StrEnum):
    """Load mode. Initial and Full batches are snapshots; only Full deletes missing keys."""

    INITIAL = "Initial"
    FULL = "Full"
    DELTA = "Delta"

    @classmethod
    def _missing_(cls, value):
        return next(
            (member for member in cls if member.lower() == str(value).lower()), None
        )


@dataclass(frozen=True)
class LoadContext:
    """Parameters for a single load.

    Attributes:
        session_no: Identifies the load together with ``package_name``. Each load is applied to
            a table only once.
        load_type: A ``LoadType`` or its case-insensitive name.
        effective_at: When the batch takes effect, truncated to seconds. Defaults to ``now``.
        read_at: When the sources were read, if known.
        reload_unchanged: Whether fact loads rewrite unchanged rows.
        start_of_time: The start date of versions created by an Initial load.
        open_end: The end date of open versions.
        separator: The delimiter for business key hashes and compatible row hashes. If set,
            every table stores the compatible row hash.
        key_version: Overrides the declared version of the master key domain.
        now: The load timestamp, captured once and used for every row.
    """

    session_no: str
    package_name: str
    load_type: LoadType = LoadType.DELTA
    effective_at: datetime | None = None
    read_at: datetime | None = None
    reload_unchanged: bool = False
    start_of_time: datetime = START_OF_TIME
    open_end: datetime = END_OF_TIME
    separator: str | None = None
    key_version: str | None = None
    now: datetime = field(default_factory=utc_now)

    def __post_init__(self):
        effective_at = _to_naive_utc(self.effective_at or self.now).replace(
            microsecond=0
        )
        object.__setattr__(self, "effective_at", effective_at)
        object.__setattr__(
            self, "read_at", self.read_at and _to_naive_utc(self.read_at)
        )
        object.__setattr__(self, "load_type", LoadType(self.load_type))

    @classmethod
    def from_settings(
        cls,
        session_no: str,
        package_name: str,
        settings: str,
        load_type: str | None = None,
        effective_at: datetime | None = None,
    ) -> "LoadContext":
        """Build a context from JSON settings. A ``load_type`` argument overrides the setting."""
        config = json.loads(settings)

        def get_timestamp(key, default=None):
            return datetime.fromisoformat(config[key]) if config.get(key) else default

        return cls(
            session_no,
            package_name,
            load_type or config.get("loadType") or LoadType.DELTA,
            effective_at,
            read_at=get_timestamp("dwCurrentDate"),
            reload_unchanged=str(config.get("skipExisting")).lower() == "true",
            start_of_time=get_timestamp("dwInitialDate", START_OF_TIME),
            open_end=get_timestamp("dwEndDate", END_OF_TIME),
            separator=config.get("separator"),
            key_version=(
                None if config.get("version") is None else str(config["version"])
            ),
        )

    @property
    def settings(self) -> str:
        """The resolved settings, as JSON that ``from_settings`` accepts."""
        return json.dumps(
            {
                "loadType": self.load_type,
                "dwCurrentDate": self.read_at and self.read_at.isoformat(),
                "skipExisting": self.reload_unchanged,
                "dwInitialDate": self.start_of_time.isoformat(),
                "dwEndDate": self.open_end.isoformat(),
                "separator": self.separator,
                "version": self.key_version,
            }
        )

    @property
    def identity(self) -> tuple[str, str]:
        """The session and package that uniquely identify this load for a table."""
        return self.session_no, self.package_name

    @property
    def takes_effect_now(self) -> bool:
        """Whether the effective time equals its default, ``now`` truncated to seconds."""
        return self.effective_at == self.now.replace(microsecond=0)

    @property
    def is_snapshot(self) -> bool:
        """Whether the batch contains every active key in its source."""
        return self.load_type is not LoadType.DELTA

    @property
    def is_test(self) -> bool:
        """Whether this is a test session, where output that fails checks is kept for inspection."""
        return self.session_no.endswith("testSession")
