"""Job settings: the keyword form of the project's settings file."""

from __future__ import annotations

from dataclasses import dataclass, replace

from moistura.schemas import FEATURES


@dataclass(frozen=True)
class Settings:
    """Parameters shared by the ingest, compile and model jobs.

    ``variables`` are the requested feature columns; ``overwrite`` lets remote
    columns replace ground columns of the same name; ``interpolate_index``
    fills NDVI / NDWI gaps; ``data_source`` is ``ISMN`` (probe networks) or
    ``ICOS`` (flux towers).
    """

    project_name: str = "soil_project"
    data_source: str = "ISMN"
    network: str = "ALDERNET"
    depth: tuple[float, float] = (0.0, 0.05)
    variables: tuple[str, ...] = tuple(FEATURES)
    overwrite: bool = False
    interpolate_index: bool = True
    interpolate_limit: int = 30
    literal_snow: bool = False
    drop_frozen: bool = False
    max_cloud: float = 80.0

    def with_(self, **changes) -> "Settings":
        return replace(self, **changes)


DEFAULT = Settings()
