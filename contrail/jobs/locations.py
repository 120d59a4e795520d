"""Storage locations used by the jobs."""

from dataclasses import dataclass, replace

from contrail.sources.files import join


@dataclass(frozen=True)
class Locations:
    """Zone paths for one deployment. `state` holds the jobs' checkpoints and progress records."""

    raw: str
    rejects: str
    processed: str
    reports: str
    state: str
    lake: str | None
    container: str | None = None

    @classmethod
    def under(cls, root: str, **overrides: str | None) -> "Locations":
        """Create locations with each zone at `<root>/<zone>`, unless set in `overrides`."""
        zones = ("raw", "rejects", "processed", "reports", "state", "lake")
        return replace(cls(**{zone: join(root, zone) for zone in zones}), **overrides)
