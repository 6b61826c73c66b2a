"""A small synthetic dataset for all input tables, consisting mostly of edge cases.

Values are sampled from short lists to produce duplicate keys, tied timestamps and boundary
durations. Some response bodies are intentionally malformed.
"""

import json
import random
from datetime import UTC, datetime, timedelta, timezone

from repotide.functions.times import DAY, HOUR
from tests.support import at, response, text

REPOS = ("o/a", "o/007", "O/a", "1e3/null", "ü/a b", "*/x")
LOGINS = (
    "ann",
    "Ann",
    "bob",
    "cy",
    "dee",
    "",
    "unknown",
    "ci[bot]",
    "a[BOT]z",
    "bot",
    "ｚ",
    "😀",
)
STATES = ("APPROVED", "CHANGES_REQUESTED", "COMMENTED") * 3 + (
    "DISMISSED",
    "approved",
    "",
)
TITLES = ("fix: a", "feat: b", "", 'say "hi"\t}],{', "WIP 😀\n")
RUNS = ((at(days=2), 90), (at(days=30), 30), (at(days=31), 30), (at(days=33), 1))
UNFINISHED_RUN = at(days=32)

_INVALID_TIMESTAMPS = (
    "",
    "soon",
    "2026-02-30T00:00:00Z",
    "2026-01-01T24:00:00Z",
    "2026-01-01T00:00:00",
)
_DAY_OFFSETS = (-62, -30, -29, -2, -1, 0, 1, 2, 4, 29, 30)
_DELAYS = (
    -HOUR,
    0,
    900,
    4 * HOUR - 1,
    4 * HOUR,
    DAY,
    DAY + 1,
    3 * DAY,
    7 * DAY,
    31 * DAY,
)
_ABSENT = object()


def generate_edge_case_tables(seed):
    """Return generated rows keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_timestamp():
        return at(days=choice(_DAY_OFFSETS), hours=choice((0, 0, 2, 4, 23)))

    def add_delay(start):
        return start + timedelta(seconds=choice(_DELAYS))

    def maybe_replace(value, *replacements, probability=0.1):
        return choice(replacements) if rng.random() < probability else value

    def random_timestamp_str():
        tz = timezone(timedelta(minutes=choice((330, -480, 0))))
        valid_timestamp = choice(
            (text(random_timestamp()), random_timestamp().astimezone(tz).isoformat())
        )
        return maybe_replace(valid_timestamp, *_INVALID_TIMESTAMPS)

    def make_record(**fields):
        fields = {
            key: maybe_replace(value, None, _ABSENT) for key, value in fields.items()
        }
        return {key: value for key, value in fields.items() if value is not _ABSENT}

    def random_week():
        return int(at(days=3 - 7 * rng.randrange(16)).timestamp()) + maybe_replace(
            0, 3600, 86400
        )

    def random_line_count():
        return choice((0, 0, 1, 2, 3, 5, 40, 2**33))

    def make_code_frequency_record():
        return [
            random_week(),
            random_line_count(),
            choice((-1, -1, 1)) * random_line_count(),
        ]

    def generate_pages(record_factory, count):
        for _ in range(count):
            records = [record_factory() for _ in range(rng.randrange(7))]
            body = json.dumps(records, indent=choice((None, 1)))
            yield response(
                maybe_replace(
                    body,
                    None,
                    "",
                    "{}",
                    "null",
                    body[:-1],
                    body + "]",
                    f"{body},{body}",
                ),
                run=choice([*(run for run, _ in RUNS), UNFINISHED_RUN]),
                repo=choice((*REPOS[:4], "new/repo")),
                status=maybe_replace(200, 202, 204, 403, 502),
                page_no=choice((1, 2)),
                pr_number=rng.randrange(8, 16),
                saved_at=random_timestamp(),
            )

    def make_pr_record():
        return make_record(
            number=rng.randrange(8, 16),
            title=choice(TITLES),
            user=make_record(login=choice(LOGINS)),
            created_at=random_timestamp_str(),
            merged_at=random_timestamp_str(),
            labels=[{"number": 1}],
        )

    def make_review_record():
        return make_record(
            user=make_record(login=choice(LOGINS)),
            submitted_at=random_timestamp_str(),
            state=choice(STATES),
        )

    def make_commit_record():
        local_part = choice(("", "É", "é", f"{choice('mM')}{rng.randrange(99)}"))
        email = local_part and f"{local_part}@example.org"
        return make_record(
            sha=f"c{rng.randrange(260, 340)}",
            commit=make_record(
                author=make_record(
                    name=choice(LOGINS), email=email, date=random_timestamp_str()
                )
            ),
            author=maybe_replace(
                None,
                make_record(login=f"{choice('lL')}{rng.randrange(60)}"),
                probability=0.4,
            ),
        )

    prs = [
        (
            repo,
            number,
            choice(TITLES),
            choice(LOGINS),
            created_at,
            merged_at,
            number % 4,
        )
        for repo in (*REPOS, "bare")
        for number in range(1, 13)
        for created_at in [random_timestamp()]
        for merged_at in [maybe_replace(add_delay(created_at), None, probability=0.3)]
    ]
    reviews = [
        (
            repo,
            maybe_replace(number, 99),
            choice(LOGINS),
            maybe_replace(add_delay(created_at), None),
            choice(STATES),
        )
        for repo, number, _, _, created_at, _, _ in rng.choices(prs, k=300)
    ]
    invalid_commit_times = [
        datetime.fromtimestamp(epoch_seconds, UTC) for epoch_seconds in (0, -1)
    ]
    commits = [
        (f"c{i}", choice((*REPOS, f"small/{i % 9}")), choice(LOGINS), committed_at)
        for i in range(300)
        for committed_at in [
            maybe_replace(random_timestamp(), *invalid_commit_times, probability=0.02)
        ]
    ]
    repo_weeks = sorted(
        {(choice((*REPOS[:3], "stats/only")), random_week()) for _ in range(150)}
    )
    return {
        "pull_requests": prs,
        "reviews": reviews + rng.choices(reviews, k=150),
        "commits": commits,
        "weekly_code_stats": [
            (*key, random_line_count(), random_line_count()) for key in repo_weeks
        ],
        "collection_runs": list(RUNS),
        "pull_pages": list(generate_pages(make_pr_record, 80)),
        "review_pages": list(generate_pages(make_review_record, 150)),
        "commit_pages": list(generate_pages(make_commit_record, 60)),
        "code_frequency_pages": list(generate_pages(make_code_frequency_record, 60)),
        "old_pull_requests": [
            (
                i,
                REPOS[i % 3],
                8 + i // 3,
                choice(TITLES),
                random_timestamp_str(),
                merged_at,
                choice((None, 2)),
            )
            for i in range(30)
            for merged_at in [maybe_replace(random_timestamp_str(), None)]
        ],
        "old_reviews": [
            (
                i,
                repo,
                number,
                maybe_replace(login, "old", probability=0.4),
                text(submitted_at) or "",
            )
            for i, (repo, number, login, submitted_at, _) in enumerate(
                rng.choices(reviews[:40], k=80)
            )
        ],
        "pull_request_closures": [
            (
                repo,
                maybe_replace(number, 99),
                choice((add_delay(created_at), add_delay(created_at), merged_at)),
            )
            for repo, number, _, _, created_at, merged_at, _ in rng.choices(prs, k=150)
        ],
    }
