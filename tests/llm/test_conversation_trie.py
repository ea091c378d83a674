"""Test the conversation trie against brute-force prefix enumeration. All turns are synthetic."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict
from os.path import commonprefix

from millrace.llm import jobs
from millrace.llm.conversation_trie import ConversationTrie, number_turns, prefix_report
from millrace.llm.documents import CONVERSATIONS
from millrace.llm.zfast_trie import SEGMENT
from tests.support import assert_same_rows, collect_rows


def group_ordered_turns(rows):
    """Return each conversation's ordered list of (role, text) turns, keyed by conversation id."""

    conversations = defaultdict(list)
    sortable_rows = (
        (conv_id, turn is not None, turn, role or "", text or "")
        for conv_id, turn, role, text in rows
    )
    for conv_id, _, _, role, text in sorted(sortable_rows):
        conversations[conv_id].append((role, text))
    return conversations


def reference_report(conversations):
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    children = Counter(prefix[:-1] for prefix in ids_by_prefix if prefix)
    leaves = Counter()
    saved_tokens = Counter()
    for prefix in sorted(ids_by_prefix, key=len, reverse=True):
        ids = ids_by_prefix[prefix]
        leaves[prefix] += not children[prefix]
        if prefix:
            saved_tokens[prefix] += (len(ids) - 1) * len(prefix[-1][1].encode().split())
            saved_tokens[prefix[:-1]] += saved_tokens[prefix]
            leaves[prefix[:-1]] += leaves[prefix]
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in ids
            if len(conversations[conv_id]) == len(prefix)
        )
        metrics = (
            len(ids),
            children[prefix],
            leaves[prefix],
            saved_tokens[prefix],
            hashlib.sha256(terminal_ids.encode()).hexdigest(),
        )
        yield ids[0], len(prefix), (
            ids_by_prefix[prefix[:-1]][0] if prefix else None
        ), *metrics


def generate_branching_conversations(seed, count):
    """Generate conversations that each branch from a prefix of an earlier one. A few span multiple segments."""
    rng = random.Random(seed)
    conversations = [[("user", "go on")] * (2 * SEGMENT + 9)]
    for length in (SEGMENT - 1, SEGMENT, SEGMENT + 1, SEGMENT + 40):
        conversations += [
            conversations[0][:length],
            [*conversations[0][:length], ("user", "stop")],
        ]
    while len(conversations) < count:
        suffix = [
            ("user", rng.choice(["", "yes", "no thanks"]))
            for _ in range(rng.choice([0, 1, 3, 20]))
        ]
        conversations.append(rng.choice(conversations)[: rng.randint(1, 30)] + suffix)
    return dict(zip(rng.sample(range(-50, 20_000), count), conversations, strict=True))


def as_rows(conversations):
    return [
        (conv_id, 3 * i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]


def test_shared_prefixes_match_reference_on_sample_data(spark, data_dir):
    expected = reference_report(
        group_ordered_turns(CONVERSATIONS.read(spark, data_dir).collect())
    )
    assert_same_rows(jobs.shared_prefixes(spark, data_dir).collect(), expected)


def test_stored_trie_supports_prefix_lookup_and_incremental_insert(spark, corpus):
    conversations = generate_branching_conversations(1, 60)
    initial, new = (
        {key: conversations[key] for key in list(conversations)[offset::2]}
        for offset in (0, 1)
    )
    initial_turns, new_turns = (
        number_turns(corpus(as_rows(batch), CONVERSATIONS.schema))
        for batch in (initial, new)
    )
    trie = ConversationTrie.empty(spark).insert(initial_turns)
    assert trie.nodes.count() <= 2 * len(initial) + 2

    longest_prefixes = {
        key: max((commonprefix([turns, other]) for other in initial.values()), key=len)
        for key, turns in new.items()
    }
    expected = [
        (key, len(turns), sum(len(text.split()) for _, text in turns))
        for key, turns in longest_prefixes.items()
    ]
    assert_same_rows(trie.shared_turns(new_turns).collect(), expected)
    assert_same_rows(
        prefix_report(trie.insert(new_turns)).collect(), reference_report(conversations)
    )


def test_handles_edge_case_rows_and_hot_keys(spark, corpus, frame, split_hot_keys):
    rows = [(conv_id, 0, "system", "Be brief.") for conv_id in range(4090, 4130)]
    rows += [
        (conv_id, 1, "user", f"Question {conv_id % 7}")
        for conv_id in range(4090, 4130, 2)
    ]
    rows += [
        (1, None, None, None),
        (1, -5, "user", "x " * 50_000),
        (2, 0, "", ""),
        (3, 0, "a", "b"),
        (4, 0, "ab", ""),
    ]
    rows += [
        (5, turn, role, text)
        for turn in (None, 1)
        for role in ("a", "user")
        for text in ("b", "a tie", "z")
    ]
    rows += [(6, 7, "user", " again\tand again\n")] * 30
    turns = number_turns(corpus(rows, CONVERSATIONS.schema))
    trie = ConversationTrie.empty(spark).insert(
        turns, frame([(0,), (1,), (9,), (9,)], "conv_id bigint")
    )
    assert_same_rows(
        prefix_report(trie).collect(),
        reference_report({0: [], 9: [], **group_ordered_turns(rows)}),
    )


def test_handles_empty_input_and_null_conversation_id(spark, corpus):
    def build_report(rows):
        return prefix_report(
            ConversationTrie.empty(spark).insert(
                number_turns(corpus(rows, CONVERSATIONS.schema))
            )
        )

    assert build_report([]).isEmpty()
    assert collect_rows(build_report([(None,) * 4]), "conv_id", "depth", "n_convs") == [
        (None, 0, 1),
        (None, 1, 1),
    ]
