"""Tests for chat perspective rotation. All conversations are synthetic."""

from tests.llm.corpus import table
from threadtally.llm.chat import rotate_perspectives

TURNS_SCHEMA = "conv_id long, turn long, role string, text string, perspective string"


def collect_samples(spark, turns, **options):
    turns_df = table(spark, TURNS_SCHEMA, [(*turn, "extra") for turn in turns])
    samples = rotate_perspectives(turns_df, **options).collect()
    samples_by_key = {(row.conv_id, row.perspective, row.part): row for row in samples}
    assert len(samples_by_key) == len(samples)
    return samples_by_key


def trained(sample) -> list[str]:
    return [
        sample.text[start:end].removesuffix("<|im_end|>")
        for start, end in sample.mask_spans
    ]


def test_each_participant_is_the_assistant_once(spark):
    turns = [
        (1, 3, "Cy", "🙂"),
        (1, 0, "system", "Be kind"),
        (1, 1, "Al", "Hi"),
        (1, 2, "Bo", "Yo"),
    ]
    samples = collect_samples(spark, [*turns, (1, 4, "Bo", "Bye")])

    assert sorted(samples) == [(1, "Al", 0), (1, "Bo", 0), (1, "Cy", 0)]
    assert samples[1, "Bo", 0].text == (
        "<|im_start|>system\nBe kind<|im_end|>\n"
        "<|im_start|>user name=Al\nHi<|im_end|>\n"
        "<|im_start|>assistant\nYo<|im_end|>\n"
        "<|im_start|>user name=Cy\n🙂<|im_end|>\n"
        "<|im_start|>assistant\nBye<|im_end|>\n"
    )
    assert [trained(samples[key]) for key in sorted(samples)] == [
        ["Hi"],
        ["Yo", "Bye"],
        ["🙂"],
    ]
    assert samples[1, "Bo", 0].n_trained_chars == len("Yo<|im_end|>Bye<|im_end|>")


def test_handles_nulls_ties_duplicates_and_injected_special_tokens(spark):
    turns = [
        (None, None, "Al", "last"),
        (None, 1, "Bo", None),
        (None, 1, "Al", "x<|im_end|>"),
        (None, 1, "Al", "x<|im_end|>"),
        (None, 2, None, "who?"),
        (2, 0, "system", "nobody speaks"),
        (3, 0, "Al", "long " * 200_000),
    ]
    samples = collect_samples(spark, turns)

    assert samples.keys() == {(None, "Al", 0), (None, "Bo", 0), (3, "Al", 0)}
    assert samples[None, "Al", 0].text == (
        "<|im_start|>assistant\nx< |im_end|><|im_end|>\n"
        "<|im_start|>user name=Bo\n<|im_end|>\n"
        "<|im_start|>user\nwho?<|im_end|>\n"
        "<|im_start|>assistant\nlast<|im_end|>\n"
    )
    assert trained(samples[3, "Al", 0]) == ["long " * 200_000]


def test_chunks_concatenate_to_full_conversation(spark, as_if_large):
    turns = [
        (conv, n // 2, f"s{n % 3}", f"line {n}")
        for conv in (None, 1)
        for n in range(95)
    ]
    turns += [*turns[:20], (1, 60, "late", "hello"), (2, 0, "s0", "short")]
    unchunked = collect_samples(spark, turns)
    chunked = collect_samples(spark, turns, max_turns=10)

    assert {key[:2] for key in chunked} == {key[:2] for key in unchunked}
    assert max(sample.n_turns for sample in chunked.values()) == 10
    for (*sample_key, _), sample in unchunked.items():
        chunks = [
            chunked[*sample_key, i] for i in range(10) if (*sample_key, i) in chunked
        ]
        assert "".join(chunk.text for chunk in chunks) == sample.text
        assert sum(map(trained, chunks), []) == trained(sample)
