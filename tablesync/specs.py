"""Small immutable descriptions of sources, credentials, masking and tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Credentials:
    """A user name and password.  The password never appears in ``repr``."""

    user: str
    password: str

    def __post_init__(self) -> None:
        if not isinstance(self.user, str) or not isinstance(self.password, str):
            raise TypeError("user and password must be plain strings")

    def __repr__(self) -> str:
        return f"Credentials(user={self.user!r}, password='***')"


@dataclass(frozen=True)
class Source:
    """A named place tables are read from.

    ``format`` is a Spark data source name.  For ``jdbc`` the ``options`` carry
    ``url`` and ``driver`` (plus any reader option such as ``fetchsize``) and a
    table name becomes ``dbtable``.  For file formats, a table ``t`` is read
    from ``f"{location}/{t}{suffix}"``.
    """

    name: str
    format: str
    location: str | None = None
    suffix: str = ""
    options: Mapping[str, str] = field(default_factory=dict)
    credentials: Credentials | None = None

    @staticmethod
    def jdbc(name: str, url: str, credentials: Credentials, driver: str | None = None,
             **options: str) -> "Source":
        opts = {"url": url, **options}
        if driver:
            opts["driver"] = driver
        return Source(name=name, format="jdbc", options=opts, credentials=credentials)

    @staticmethod
    def files(name: str, location: str, format: str = "parquet",
              suffix: str | None = None, **options: str) -> "Source":
        return Source(name=name, format=format, location=location.rstrip("/"),
                      suffix=f".{format}" if suffix is None else suffix, options=options)

    def secrets(self) -> list[str]:
        """Strings that must never be echoed in messages."""
        out = []
        if self.credentials is not None and self.credentials.password:
            out.append(self.credentials.password)
        return out

    def __repr__(self) -> str:
        shown = {k: v for k, v in self.options.items() if "password" not in k.lower()}
        return (f"Source(name={self.name!r}, format={self.format!r}, "
                f"location={self.location!r}, options={shown!r}, "
                f"credentials={self.credentials!r})")


@dataclass(frozen=True)
class MaskPolicy:
    """Which columns of a table are masked, and how.

    ``method`` is ``"hash"`` (Spark's seed-42 Murmur3, the historical masking;
    NULL becomes 42) or ``"hmac_sha256"`` (keyed, NULL stays NULL).  The hash is
    not an anonymisation: it has no key, so short values such as phone numbers
    can be recovered by trying candidates.  Prefer HMAC for personal data.
    """

    columns: tuple[str, ...]
    method: str = "hash"
    key: bytes | None = field(default=None, repr=False)

    def __post_init__(self) -> None:
        if self.method not in ("hash", "hmac_sha256"):
            raise ValueError(f"unknown masking method {self.method!r}")
        if self.method == "hmac_sha256" and not self.key:
            raise ValueError("hmac_sha256 masking needs a key")


PHONE_COLUMNS = ("mobile", "telephone")
NAME_COLUMNS = ("lastname", "firstname")


@dataclass(frozen=True)
class RangeSplit:
    """How to split a source read into parallel id ranges.

    With ``bounds`` None the reader asks the source for the column's min and
    max and splits evenly; otherwise ``bounds`` are the inner split points
    (for example from :func:`tablesync.sources.bounds.balanced_bounds`) and each
    range becomes one read task.  Bounds only place the splits: NULL and
    out-of-range keys are still read, by the first and last ranges.
    """

    column: str
    num_partitions: int
    bounds: tuple[int, ...] | None = None


@dataclass(frozen=True)
class TableSpec:
    """One table to replicate: where it comes from, how it is masked, where it goes."""

    table: str
    source: Source
    lake_path: str
    mask: MaskPolicy | None = None
    split: RangeSplit | None = None
    warehouse_table: str | None = None

    @property
    def target(self) -> str:
        return self.warehouse_table or self.table
