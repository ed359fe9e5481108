"""Sample datasets: one small enough to verify by hand, and one with matching records and edge cases for every job.

All data is synthetic: generated words are random characters, and the accounts, numbers
and malformed rows are fictitious.
"""

from datetime import UTC, datetime
from math import inf, nan
from random import Random

from tests.support import at, day

SHOW_AND_COUPON = {
    "exemplars": [
        ("SHOW", "live show add wx"),
        ("SHOW", "live cam free show"),
        ("SPAM", "free coupon add wx"),
        ("OFF", "coupon deal today"),
    ],
    "messages": [
        ("u1", "m1", "please add wx for live show"),
        ("u1", "m2", "free coupon today"),
        ("u2", "m3", "hello world today"),
        ("u3", "m4", "free lunch"),
        ("u4", "m5", "live live show show free"),
        ("u5", "m6", "add"),
        ("u6", "m7", "good morning"),
        ("u7", "m8", "nice day"),
        ("u8", "m9", "wx"),
        ("u9", "m10", "cam test"),
        ("u10", "m11", ""),
        ("u11", "m12", "too\tmany"),
    ],
    "lexicon": ["live", "show", "free", "coupon", "wx", "add", "cam"],
    "obvious_words": [("SHOW", "show"), ("SPAM", "coupon"), ("SHOW", "free")],
    "online_types": ["SHOW", "SPAM"],
}

# There is no batch on the 7th, so the 8th has no previous-day data.
DAYS = (5, 6, 8)
TOPICS = ("LOAN", "LOAN_NEG", "BET", "诈 骗/1", "OFFLINE")

# Covers SQL and regex metacharacters, record delimiters, Unicode whitespace, and two characters
# that sort differently in code point order and UTF-16 order.
EDGE_CASE_WORDS = (
    "it's",
    "back\\slash",
    "${x}",
    "a|b#c",
    '"q"',
    "null",
    "Case",
    "case",
    "a　b",
    "a\xa0b",
    "～",
    "😀",
)


class _SampleDataGenerator:
    def __init__(self, seed: int):
        self.random = Random(seed)
        self.common = self._new_words(40)
        self.topic_words = {topic: self._new_words(16) for topic in TOPICS}
        self.topic_words["LOAN_NEG"][:6] = self.topic_words["LOAN"][:6]
        self.topic_words["BET"] += EDGE_CASE_WORDS
        self.scripts = [
            (topic, self.random.sample(self.topic_words[topic], 8))
            for topic in TOPICS
            for _ in range(4)
        ]
        self.uncovered = self._new_words(5)
        self.slang = self._new_words(2)
        self.flood = " ".join(
            [*self.topic_words["LOAN"][:3], *self.scripts[0][1], "5550100"]
        )

    def _new_words(self, n: int) -> list[str]:
        return [
            "".join(chr(self.random.randint(0x4E00, 0x9FA5)) for _ in range(2 + i % 2))
            for i in range(n)
        ]

    def text(self) -> tuple[str, str]:
        """Return (verdict, text) for a template variant, a campaign without exemplars, or a normal chat message."""
        draw = self.random.random()
        if draw < 0.55:
            topic, template = self.random.choice(self.scripts)
            extras = [
                *self.topic_words[topic],
                *self.common[:5],
                *self.topic_words["LOAN"][:2],
                "5550101",
                "5550102",
            ]
            words = self.random.sample(
                template, self.random.randint(3, 8)
            ) + self.random.choices(extras, k=2)
            return "CLEAN" if topic.endswith("_NEG") else topic, " ".join(
                template if draw < 0.1 else words
            )
        if draw < 0.62:
            return "NEW", " ".join(self.uncovered[: self.random.randint(2, 5)])
        return "CLEAN", " ".join(
            self.random.choices(self.common + self.slang, k=self.random.randint(1, 7))
        )

    def messages_and_reviews(self) -> tuple[list[tuple], list[tuple]]:
        messages, reviews = [], []
        for i in range(330):
            verdict, text = ("LOAN", self.flood) if i % 3 == 0 else self.text()
            uin = (
                "relay"
                if self.random.random() < 0.33
                else f"u{self.random.randrange(90)}"
            )
            event_day = self.random.choice(DAYS)
            row = (
                uin,
                f"m{i}",
                text,
                at(200 * self.random.randrange(40), event_day),
                day(event_day),
            )
            messages.append(row)
            if i % 9 == 1:
                messages.append((*row[:4], day(self.random.choice(DAYS))))
            if i % 11 == 2:
                messages.append(
                    (
                        uin,
                        row[1],
                        self.text()[1],
                        at(200 * self.random.randrange(40), event_day),
                        day(DAYS[-1]),
                    )
                )
            if i % 2:
                reviews.append(
                    (i, uin, row[1], "CLEAN" if i % 7 == 0 else verdict, at(80_000, 9))
                )
            if i % 10 == 1:
                reviews += 2 * [
                    (
                        1000 - i,
                        uin,
                        row[1],
                        "BET",
                        at(self.random.choice([0, 80_000, 90_000]), 9),
                    )
                ]
        reviews += [
            (2000, "u1", "unknown", "BET", at(0)),
            (2001, None, "m1", "BET", at(0)),
        ]
        reviews += [
            (2002 + n, "", "", verdict, at(n))
            for n, verdict in enumerate(["BET", None, "", "A\tB"])
        ]
        return messages + self._odd_messages(), reviews

    def _odd_messages(self) -> list[tuple]:
        loan = self.topic_words["LOAN"]
        first_day = day(DAYS[0])
        texts = [
            None,
            "",
            " ",
            f"  {loan[0]}  {loan[1]} ",
            f"{loan[0]}\t{loan[1]}",
            f"{loan[0]}\n",
            f"\r{loan[0]}",
        ]
        texts += [
            " ".join(EDGE_CASE_WORDS),
            "plus minus",
            "plus",
            "minus minus plus",
            "orphan",
            "1234 12345x 00123",
        ]
        texts += [
            " ".join([self.common[0]] * 2500 + loan[:4]),
            f"{loan[0]} {loan[0]} {loan[1]}",
        ]
        message_keys = [(None, "m"), ("u", None), ("u\t", "m"), ("", "")]
        return [
            *(
                (f"odd{i}", "m", text, at(0, DAYS[0]), first_day)
                for i, text in enumerate(texts)
            ),
            *(
                (uin, msgid, self.flood, at(0), first_day)
                for uin, msgid in message_keys
            ),
            *(
                (f"new{i}", "m", f"craze {self.common[1]}", None, day(DAYS[1]))
                for i in range(7)
            ),
            ("LOAN", "seed", self.flood, None, first_day),
            ("OFFLINE", "", " ".join(self.scripts[-1][1]), None, first_day),
            (
                "007",
                "m",
                self.flood,
                datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC),
                first_day,
            ),
            ("7", "m", self.flood, at(0, 30), first_day),
            ("only", "malformed", None, None, day(9)),
        ]

    def exemplars(self) -> list[tuple]:
        loan = self.topic_words["LOAN"]
        rows = [
            (topic, " ".join(words), day(1 + i % 3))
            for i, (topic, words) in enumerate(self.scripts)
        ]
        rows += [rows[0], (*rows[2][:2], None), ("BET", rows[1][1], day(3))]
        rows += [("loan", f" {loan[0]}  {loan[0]} ", day(1))]
        rows += [
            ("LOAN", loan[0]),
            ("BET", "plus"),
            ("LOAN", "plus minus"),
            ("BET", "minus minus plus"),
            ("", loan[1]),
        ]
        rows += [
            ("LOAN", f"{self.common[0]} {self.common[2]}"),
            ("BET", "unsent " * 30),
            ("BET", self.common[3]),
        ]
        return [
            *rows,
            (None, loan[0]),
            ("BET", None),
            ("BET", ""),
            ("BET", " "),
            ("BET", "a\tb", day(20)),
        ]

    def chat_lines(self) -> list[tuple]:
        emoji_codes = ["[微笑]", "[OK]", "[ok]", "[无此]", "[微[色]笑]", "["]
        noise = [
            "",
            "",
            "",
            " ",
            ",",
            "，",
            *emoji_codes,
            "*",
            "http://x.invalid",
            "😀",
        ]
        lines = []
        for i in range(120):
            words = self.text()[1].split(" ")
            text = "".join(
                word[0] + self.random.choice(["", "", "", "*", "[色]"]) + word[1:]
                for word in words
            )
            prefix = self.random.choice(noise)
            suffix = self.random.choice(noise)
            lines.append(f"u{i % 9}\tm{i % 100}\t{prefix}{text}{suffix}")
        spam = self.flood.replace(" ", "")
        lines += [
            "",
            "\t\t",
            "a\tb",
            "a\tb\t",
            "a\tb\tc\td",
            "a\tb\t ",
            "a\tb\tlatin only",
        ]
        lines += [lines[0], lines[1] + "\t\t"]
        lines += [
            f"\t\t{spam}",
            f"a\nb\tm\t{spam}",
            f'"q\tnull\t\\{spam}\r',
            f"long\tm\t{'字' * 3000}{spam}",
        ]
        return [(3 * i, day(DAYS[i % 3]), line) for i, line in enumerate(lines)]

    def vectors(self) -> list[tuple]:
        def sample_gaussian(centroid: list[float], stddev: float) -> list[float]:
            return [self.random.gauss(mean, stddev) for mean in centroid]

        vectors = {
            word: sample_gaussian([0.0] * 32, 1)
            for word in self.common + self.uncovered
        }
        for words in self.topic_words.values():
            centroid = sample_gaussian([0.0] * 32, 1)
            vectors |= {word: sample_gaussian(centroid, 1) for word in words}
        invalid = [
            None,
            [1.0] * 31,
            [1.0] * 33,
            [None] + [1.0] * 31,
            [nan] * 32,
            [inf] + [1.0] * 31,
            [0.0] * 32,
        ]
        vectors |= dict(zip(self.common[3:], invalid, strict=False))
        return list(
            (
                vectors | {"plus": [1.0] * 32, "minus": [-1.0] * 32, "": [9.0] * 32}
            ).items()
        )


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    """Generate rows for every input table, with skew: a third of messages share one text, and a third one account."""
    generator = _SampleDataGenerator(seed)
    messages, reviews = generator.messages_and_reviews()
    words_by_topic = generator.topic_words
    lexicon = [
        word for words in words_by_topic.values() for word in words[:10]
    ] + generator.uncovered[:4]
    topic_keywords = [
        (topic, word) for topic, words in words_by_topic.items() for word in words[:3]
    ]
    dictionary = generator.common + [
        word for words in words_by_topic.values() for word in words[10:]
    ]
    dictionary += [generator.common[1][:2], generator.common[0] + generator.common[2]]
    return {
        "messages": messages,
        "reviews": reviews,
        "exemplars": generator.exemplars(),
        "chat_lines": generator.chat_lines(),
        "pretrained_vectors": generator.vectors(),
        "lexicon": [
            *lexicon,
            *EDGE_CASE_WORDS,
            generator.common[0],
            "orphan",
            "unsent",
            "unused",
            "two words",
            "a\tb",
            "",
            None,
        ],
        "obvious_words": [
            *topic_keywords,
            ("BET", generator.common[7]),
            ("BET", generator.common[8][0]),
            (None, "x"),
            ("BET", ""),
        ],
        "online_types": [*TOPICS[:-1], "BET", "OFFLINE ", "UNUSED", "", None],
        "segment_words": [*dictionary, "字", "55", "a b", "", None],
    }
