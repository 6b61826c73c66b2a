"""Repo filters for loads and reports."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Scope:
    """Selects all repos, the repos of one `owner`, or a single `repo` by its full name."""

    owner: str | None = None
    repo: str | None = None

    def __post_init__(self) -> None:
        if self.owner is not None and (self.repo is not None or "/" in self.owner):
            raise ValueError(
                "Choose either one owner, whose name has no slash, or one repo"
            )

    def covers(self, repo: Column) -> Column:
        """Return a filter for repos in this scope that supports Parquet predicate pushdown."""
        if self.repo is not None:
            return repo == self.repo
        if self.owner is not None:
            return (repo == self.owner) | repo.startswith(f"{self.owner}/")
        return F.lit(True)

    def covers_response(self) -> Column:
        """Return the scope filter for responses, which store `org` and `repo_name` separately."""
        owner = self.owner if self.repo is None else self.repo.split("/")[0]
        repo = F.concat("org", F.lit("/"), "repo_name")
        return Scope(owner).covers(F.col("org")) & self.covers(repo)

    def includes(self, other: "Scope") -> bool:
        owns_repo = other.repo is not None and other.repo.split("/")[0] == self.owner
        return self in (ALL_REPOS, other) or owns_repo


ALL_REPOS = Scope()
