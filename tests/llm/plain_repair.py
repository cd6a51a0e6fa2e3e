"""Reference implementation of conversation repair for testing the chunked one: a forward pass with full audits."""

import hashlib
import re
from collections import Counter, defaultdict
from itertools import pairwise

_ALLOWED_NEXT_ROLES = {"": "su", "s": "u", "u": "a", "a": "u"}


def _detect_faults(messages):
    seen = set()
    for _, role, text in messages:
        last_char = re.sub(r"[\x20\x09-\x0D]", "", text)[-1:]
        yield (
            "blank"
            if not last_char
            else (
                "duplicate"
                if (role, text) in seen
                else None if last_char in ".!?" else "truncated"
            )
        )
        seen.add((role, text))


def _extend_paths(paths, edits):
    """Extend each path (cost, audit, lines), keyed by last role initial, with each valid (edit, cost, role, text)."""
    for last_role, (cost, audit, lines) in paths.items():
        for edit, edit_cost, role, text in edits:
            if role is None:
                yield last_role, (cost + edit_cost, audit + edit, lines)
            elif role and role[0] in _ALLOWED_NEXT_ROLES[last_role]:
                yield role[0], (
                    cost + edit_cost,
                    audit + edit,
                    (*lines, f"{role}:{text}"),
                )


def _select_best_paths(paths):
    """Return the lowest-cost path per last role initial, breaking ties by the lexicographically smallest audit.

    Of two equal-cost audits of the same messages, neither is a prefix of the other, so extending them keeps the order.
    """
    best_paths = {}
    for last_role, path in paths:
        best_paths[last_role] = min(best_paths.get(last_role, path), path)
    return best_paths


def _with_insertions(paths):
    for _ in range(2):
        paths = _select_best_paths(
            [
                *paths.items(),
                *_extend_paths(
                    paths, [("I", 3, role, "") for role in ("user", "assistant")]
                ),
            ]
        )
    return paths


def repair_conversation(messages):
    """Return the repair summary for one conversation, given as ordered (turn, role, text) tuples."""
    faults, paths = list(_detect_faults(messages)), {"": (0, "", ())}
    for (_, role, text), fault in zip(messages, faults):
        edits = [("D", 4, None, None)]
        penalty = 3 * (fault == "truncated")
        if fault in (None, "truncated"):
            edits += [
                ("K", penalty, role, text),
                ("R", 3 + penalty, "user", text),
                ("R", 3 + penalty, "assistant", text),
            ]
        paths = _select_best_paths(_extend_paths(_with_insertions(paths), edits))
    cost, audit, lines = min(
        path
        for last_role, path in _with_insertions(paths).items()
        if last_role in ("", "a")
    )
    turns = {turn for turn, _, _ in messages} - {None}
    counts = Counter(faults)
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal_transitions = sum(
        prev[1][:1] + curr[1][:1] not in ("su", "ua", "au")
        for prev, curr in pairwise(messages)
    )
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
    return (
        gaps,
        counts["blank"],
        counts["duplicate"],
        counts["truncated"],
        illegal_transitions,
        cost,
        audit,
        digest,
    )


def summarize_conversations(rows, expected_ids=()):
    """Group (conv_id, turn, role, text) rows by conv_id and return each conversation's repair summary."""
    conversations = defaultdict(list, {conv_id: [] for conv_id in expected_ids})
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn, role or "", text or ""))
    return {
        conv_id: repair_conversation(
            sorted(messages, key=lambda message: (message[0] is not None, message))
        )
        for conv_id, messages in conversations.items()
    }
