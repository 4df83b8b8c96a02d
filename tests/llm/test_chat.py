"""Tests for chat windowing and round-trip parsing. All turns are synthetic."""

import hashlib
import random
from itertools import accumulate, product

import pytest
from pyspark.sql.functions import col, length, size
from tokenizers import Tokenizer

from tests.llm.support import PYTHON_OPERATORS, documents, random_text
from tests.support import get_formatted_plan, collect_tuples
from waycairn.llm.chat import (
    WindowBudget,
    ChatTemplate,
    build_chat_windows,
    compute_conversation_digests,
)
from waycairn.llm.queries import training_vocabulary

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
SIMPLE_TEMPLATE = ChatTemplate("<b", "<s", "<e", reserved=())


def digests(rows):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    for conv_id in sorted({row[0] for row in rows} - {None}):
        turns = [
            (turn is None, turn or 0, role or "", text or "")
            for row_conv_id, turn, role, text in rows
            if row_conv_id == conv_id
        ]
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        yield conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text)


def test_windows_keep_system_turn_and_mask_repeated_history(tables):
    messages = [
        ("system", "S"),
        ("user", "U1"),
        ("assistant", "A1"),
        ("user", "U2"),
        ("assistant", "A2"),
    ]
    messages += [("user", "U" * 30), ("assistant", "A3")]
    turns = tables.of(
        TURNS_SCHEMA, [(1, i, *message) for i, message in enumerate(messages)]
    )

    windows = build_chat_windows(
        turns,
        SIMPLE_TEMPLATE,
        WindowBudget(
            tokens=23, history_turns=2, history_tokens=12, count_tokens=length
        ),
    )

    rows = windows.orderBy("position").collect()
    assert [row.text for row in rows] == [
        "<bsystem<sS<e<buser<sU1<e<bassistant<sA1<e<buser<sU2<e",
        "<bsystem<sS<e<bassistant<sA1<e<buser<sU2<e<bassistant<sA2<e",
        f"<bsystem<sS<e<buser<s{'U' * 30}<e",
        "<bsystem<sS<e<bassistant<sA3<e",
    ]
    assert [[row.text[start:end] for start, end in row.loss_spans] for row in rows] == [
        ["A1"],
        ["A2"],
        [],
        ["A3"],
    ]
    assert [(row.n_repeated, row.n_tokens, row.over_budget) for row in rows] == [
        (0, 23, False),
        (3, 23, False),
        (1, 39, True),
        (1, 11, False),
    ]
    assert not any(
        name in get_formatted_plan(compute_conversation_digests(windows))
        for name in PYTHON_OPERATORS
    )


def test_history_and_system_turn_are_preserved_across_sections(tables):
    rows = [(1, i, "assistant" if i else "system", str(i)) for i in range(8)]
    windows = build_chat_windows(
        tables.of(TURNS_SCHEMA, rows),
        SIMPLE_TEMPLATE,
        WindowBudget(history_turns=1, section_tokens=20),
    )
    actual = (
        windows.orderBy("position")
        .select(SIMPLE_TEMPLATE.parsed(col("text"))["text"], "n_repeated")
        .collect()
    )
    assert [tuple(row) for row in actual] == [(list("0123"), 0), (list("034567"), 2)]


@pytest.mark.parametrize(
    "budget",
    [
        WindowBudget(),
        WindowBudget(tokens=60, history_turns=3, history_tokens=25, section_tokens=90),
    ],
)
def test_turns_and_loss_text_round_trip_with_adversarial_input(tables, budget):
    rng, template = random.Random(0), ChatTemplate()
    fragments = [
        *template.controls,
        "\\",
        "\\\\",
        "<",
        "<\\/s>",
        "/s>",
        "[",
        "\n",
        "\r",
        "ok ",
        "🙂",
        "$1",
    ]
    roles = ["user", "assistant", "assistant", "system", None, "tool</s>\n<|text|>"]
    rows = [
        (
            conv_id,
            rng.choice([i, i, i, i - 3, None]),
            rng.choice(roles),
            "".join(rng.choices(fragments, k=i % 6)),
        )
        for conv_id in range(25)
        for i in range(conv_id * 2)
    ]
    rows += rows[:30] + [(50, 0, "assistant", None), (None, 0, "user", "left out")]
    rows += [(51, 0, "assistant", "x " * 200_000)] + [
        (52, 1, "assistant", "again")
    ] * 100

    windows = build_chat_windows(
        tables.of(f"{TURNS_SCHEMA}, section string, tokens string", rows),
        template,
        budget,
    )

    assert collect_tuples(
        compute_conversation_digests(windows, template).drop("formatted_chars")
    ) == list(digests(rows))
    n_new_turns = size(template.parsed(col("text"))) - col("n_repeated")
    assert windows.filter(
        (col("n_tokens") > budget.tokens) & (n_new_turns > 1)
    ).isEmpty()


def reference_windows(rows, budget):
    """Build one conversation's windows sequentially and return them as ``(turns, n_repeated)`` tuples."""
    turns = [
        (role, text)
        for *_, role, text in sorted(
            (n is None, n or 0, role, text) for _, n, role, text in rows
        )
    ]
    token_counts = [len(text.encode()) + 4 for _, text in turns]
    sections = [
        offset // budget.section_tokens
        for offset in accumulate(token_counts, initial=0)
    ]
    system_indices = [i for i, (role, _) in enumerate(turns) if role == "system"][:1]
    windows = []

    def count_tokens(indices):
        return sum(token_counts[i] for i in indices)

    for i in range(len(turns)):
        if (
            i
            and sections[i] == sections[i - 1]
            and count_tokens([*windows[-1][0], i]) <= budget.tokens
        ):
            windows[-1][0].append(i)
            continue
        for start in range(max(i - budget.history_turns, 0), i + 1):
            turn_indices = [j for j in system_indices if j < start] + list(
                range(start, i + 1)
            )
            if (
                count_tokens(range(start, i)) <= budget.history_tokens
                and count_tokens(turn_indices) <= budget.tokens
            ):
                break
        windows.append((turn_indices, len(turn_indices) - 1))
    return [
        ([turns[i] for i in turn_indices], n_repeated)
        for turn_indices, n_repeated in windows
    ]


@pytest.mark.parametrize(
    "budget",
    [
        WindowBudget(),
        WindowBudget(70, 3, 40, section_tokens=200),
        WindowBudget(70, section_tokens=9),
    ],
)
def test_windows_match_reference_for_any_turn_numbering(tables, budget):
    rng = random.Random(1)
    numberings = [
        lambda i: 1010 + 10 * i,
        lambda i: 2000 * i,
        lambda i: i // 700,
        lambda _: None,
    ]
    conversations = [
        [(conv_id, -1, "system", "Be brief")]
        + [
            (
                conv_id,
                numbering(i),
                ("user", "assistant")[i % 2],
                "é" * rng.randrange(12),
            )
            for i in range(n_turns)
        ]
        for conv_id, (numbering, n_turns) in enumerate(product(numberings, (4, 3000)))
    ]
    windows = build_chat_windows(
        tables.of(TURNS_SCHEMA, sum(conversations, [])), SIMPLE_TEMPLATE, budget
    ).orderBy("conv_id", "position")
    actual = windows.select(SIMPLE_TEMPLATE.parsed(col("text")), "n_repeated").collect()

    assert actual == [
        window for rows in conversations for window in reference_windows(rows, budget)
    ]
    assert all(turns[0] == ("system", "Be brief") for turns, _ in actual)


def test_default_token_estimate_is_an_upper_bound(tables):
    tokenizer = Tokenizer.from_file(training_vocabulary().path)
    texts = [
        "山上的湖水" * 50,
        "🙂🙃",
        "zqxj 0123456789",
        "\n\n\t  a",
        random_text(300, 1),
        "",
    ]
    estimates = collect_tuples(
        documents(tables, texts), "text", WindowBudget().count_tokens(col("text"))
    )
    assert all(
        count >= len(tokenizer.encode(text, add_special_tokens=False))
        for text, count in estimates
    )


def test_empty_input_returns_no_rows(tables):
    assert (
        collect_tuples(
            compute_conversation_digests(
                build_chat_windows(tables.of(TURNS_SCHEMA, []))
            )
        )
        == []
    )


def test_template_rejects_forgeable_markers():
    with pytest.raises(ValueError):
        ChatTemplate(begin="<<begin>>")
