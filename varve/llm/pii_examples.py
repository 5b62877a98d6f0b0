"""Template-based synthetic training data for the PII model, for use when no annotated corpus is available.

All values are random digits in common formats and are not taken from real people.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.llm.pii_candidates import iban_remainder

NUM_EXAMPLES = 6000

# Each template is (PII kind or None for negatives, preceding cue phrases, value formats with # as a digit placeholder).
TEMPLATES = (
    (
        "phone",
        [
            "call me on",
            "phone:",
            "tel.",
            "my mobile is",
            "fax",
            "you can reach her at",
            "text us on",
        ],
        [
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
            "0## #### ####",
            "0# ## ## ## ##",
            "###-####",
            "0#########",
        ],
    ),
    ("phone", ["", "or", "try"], ["(###) ###-####", "###-###-####"]),
    (
        "card",
        ["card number", "my visa is", "credit card:", "paid with", "debit card no."],
        [
            "4### #### #### ####",
            "5###-####-####-####",
            "4###############",
            "37## ###### #####",
            "4############",
        ],
    ),
    (
        "email",
        ["", "write to", "e-mail:", "contact"],
        [
            "user## [at] example [dot] org",
            "a.person(at)example.com",
            "name#[at]mail.example[dot]net",
        ],
    ),
    (
        "ip",
        ["", "logged in from", "client", "his ip is"],
        [
            "2001:db8::#a#:##f",
            "2001:db8:##a#:#:#b:c##:##:#e##",
            "fe80::#c#:##ff:fe##:#",
        ],
    ),
    (
        "national_id",
        [
            "ssn",
            "my social security number is",
            "taxpayer id:",
            "national insurance no.",
        ],
        ["1##-1#-###1", "2## 2# ###2", "3##3####3"],
    ),
    ("national_id", ["", "under"], ["4##-4#-###4"]),
    (
        "iban",
        ["", "iban:", "transfer it to", "my bank account is"],
        [
            "DE00 #### #### #### #### ##",
            "GB00TEST##############",
            "ES00 #### #### #### #### ####",
        ],
    ),
    (
        "birth_date",
        ["born on", "date of birth:", "dob", "her birthday is", "i was born"],
        ["1#/03/19##", "2#.11.19##", "19##-07-1#", "5/1#/200#"],
    ),
    (
        "address",
        ["", "she lives at", "my address is", "ship it to", "home:"],
        [
            "1## Maple Street",
            "2# Old Mill Road",
            "3### North Example Ave",
            "4 Garden Lane",
        ],
    ),
    (
        None,
        [
            "order",
            "invoice no.",
            "isbn",
            "serial number",
            "tracking code",
            "your ticket",
            "part",
            "item",
        ],
        [
            "################",
            "####-####-####-####",
            "978-#-###-#####-#",
            "###-###-####",
            "###-##-####",
            "#########",
        ],
    ),
    (
        None,
        [
            "",
            "about",
            "a total of",
            "the price is",
            "between",
            "page",
            "we counted",
            "my score was",
        ],
        [
            "##",
            "###",
            "19##",
            "#####",
            "#######",
            "#########",
            "##########",
            "# ### ###",
            "19##-20##",
            "###.####",
        ],
    ),
    (
        None,
        ["", "see", "row", "code"],
        ["################", "############", "## ## ## ##", "AB## CDEF ####", "##-##"],
    ),
    (
        None,
        ["", "published", "updated on", "the meeting is on", "from", "our deadline is"],
        ["1#/03/20##", "2#.11.19##", "20##-07-1#", "5/1#/200#"],
    ),
    (None, ["", "at", "it took", "ratio"], ["1#:2#:3#", "#:0#:1#", "#:#:#"]),
    (
        None,
        ["", "version", "build", "section"],
        ["1#.#.3###.###", "#.#.9##.#", "+# ###", "+#.##"],
    ),
)

# Filler text added before and after the generated phrase.
OPENINGS = [
    "",
    "Hello, ",
    "As we said before, ",
    "Thanks for the note.\n",
    "For the record - ",
    "Lorem ipsum dolor ",
]
CLOSINGS = [
    "",
    ".",
    ", thank you.",
    " and nothing else.",
    "\nKind regards",
    " if that helps",
    "!! sit amet",
]


def generate_synthetic_examples(
    spark: SparkSession, num_examples: int = NUM_EXAMPLES, seed: int = 42
) -> DataFrame:
    """Generate `num_examples` rows with `doc_id`, `text` and ground-truth `spans` (`kind`, `start`, `end`)."""

    def random_int(upper_bound: Column | int, *salts: Column | str) -> Column:
        return F.pmod(
            F.xxhash64("id", F.lit(seed), *map(F.lit, salts)), F.lit(upper_bound)
        ).cast("int")

    def random_choice(options: Column, salt: str) -> Column:
        return options[random_int(F.size(options), salt)]

    def fill_digit(character: Column, index: Column) -> Column:
        return F.when(
            character == "#", random_int(10, "digit", index).cast("string")
        ).otherwise(character)

    templates = F.array(
        *(
            F.struct(
                F.lit(kind).cast("string").alias("kind"),
                F.lit(cues).alias("cues"),
                F.lit(formats).alias("forms"),
            )
            for kind, cues, formats in TEMPLATES
        )
    )
    cue = F.concat(
        F.nullif(random_choice(F.col("template.cues"), "cue"), F.lit("")), F.lit(" ")
    )
    text_parts = (
        spark.range(num_examples)
        .withColumn("template", random_choice(templates, "template"))
        .select(
            "id",
            "template.kind",
            F.concat_ws("", random_choice(F.lit(OPENINGS), "opening"), cue).alias(
                "lead"
            ),
            F.array_join(
                F.transform(
                    F.split(random_choice(F.col("template.forms"), "form"), ""),
                    fill_digit,
                ),
                "",
            ).alias("value"),
        )
    )
    check_digits = F.format_string("%02d", 98 - iban_remainder(F.col("value")))
    value = F.when(
        F.col("kind") == "iban", F.overlay("value", check_digits, 3)
    ).otherwise(F.col("value"))
    span = F.struct(
        "kind",
        F.length("lead").alias("start"),
        (F.length("lead") + F.length("value")).alias("end"),
    )
    return text_parts.select(
        F.col("id").alias("doc_id"),
        F.concat("lead", value, random_choice(F.lit(CLOSINGS), "closing")).alias(
            "text"
        ),
        F.array_compact(F.array(F.when(F.col("kind").isNotNull(), span))).alias(
            "spans"
        ),
    )
