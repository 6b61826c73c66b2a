"""Constants and column expressions for account names, repo names and review states."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from repotide.functions.arithmetic import as_column

# Sentinel values for a missing pull request author and a missing reviewer login.
NO_AUTHOR = ""
UNKNOWN_REVIEWER = "unknown"

# States that count as a submitted review.
APPROVED = "APPROVED"
CHANGES_REQUESTED = "CHANGES_REQUESTED"
COMMENTED = "COMMENTED"
VALID_REVIEW_STATES = (APPROVED, CHANGES_REQUESTED, COMMENTED)


def is_bot(name: Column | str) -> Column:
    """Check whether the name contains `[bot]`, ignoring ASCII case."""
    name = as_column(name)
    return name.contains("[") & name.rlike(r"(?i)\[bot\]")


def is_human_author(name: Column | str) -> Column:
    """Check whether the author is present and is not a bot."""
    return (as_column(name) != NO_AUTHOR) & ~is_bot(name)


def is_known_login(login: Column | str) -> Column:
    """Check whether a login is a real account rather than a missing-value sentinel."""
    return ~as_column(login).isin(NO_AUTHOR, UNKNOWN_REVIEWER)


def is_human_login(login: Column | str) -> Column:
    return is_known_login(login) & ~is_bot(login)


def repo_owner(repo: Column | str) -> Column:
    """Return the repo name before the first slash, or the full name if it has no slash."""
    return F.substring_index(repo, "/", 1)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A to Z and leave all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
