"""Test name detection without a gazetteer, and entity resolution. All names and other personal data are synthetic."""

import re
from collections import Counter
from random import Random

import pytest

from bookchit.llm.names import FEMALE, GIVEN_NAMES, MALE
from bookchit.llm.persons import count_word_usage
from bookchit.llm.pii import pseudonymise
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.llm.plain_pii import reference_mentions, reference_pseudonymise
from tests.support import assert_rows_equal, make_df, new_session_with_settings

KEY = b"made up for the tests"
# Templates with given name and surname placeholders, then templates whose capitalised words are not person names.
PERSON_TEMPLATES = """{G} {S} opened the new shop last week.
Yesterday {G} {S} sent the report to the board.
The prize went to {G} {S}, a young baker.
Name: {G} {S}
We met {G} {S} at the station. Afterwards {S} drove home.
"It was cold," {G} {S} said.
Dear {G}, your order is on its way.
Photo by {G} {S}
Please ask Dr. {S} about the results.
According to {G} van {S}, the bridge is safe.
Nobody had told {G} K. {S} about it.
Suddenly {G} {S} stood up.
It was signed by {G} {U} on the same day.
The letter was meant for {S}.""".split("\n")
NON_PERSON_TEMPLATES = """The {T} Company opened a new shop in {T} last week.
Getting Started With Your New Order
They walked along {T} Street to the {T} Museum.
Our Annual Report Is On Its Way
It is licensed under the {T} Public License.
We flew from {T} to {T} on Monday and suddenly it was cold.
She works at the University of {T} in New {T}.
Install {T} first, then run the {T} Setup Wizard.
Sales rose in March, getting the annual results started.
Der Hund sah die Katze. Er gab dem Kunden Geld, und das Geld war weg.
He bought a {T} {T} phone.
They launched {T} {T} in spring.
READ THE {U} MANUAL FIRST""".split("\n")
CASES = {
    "unlisted": "Kevin Johnson met Nancy Wilson",
    "label": "Name: Olga Schmidt",
    "her": "Mrs. Andrea Quimby",
    "him": "Mr. Andrea Rossi",
    "both untitled": "we saw Andrea Quimby and Andrea Rossi",
    "by his surname": "Noa Vexley came. Mr. Vexley left, and Noa waved.",
    "by pronouns": "Joshua Tarn lost his hat. Megan Tarn found it. She laughed.",
    "surname alone": "Quimby was late. QUIMBY'S fault.",
    "epithet": "Paul The Apostle wrote. The end.",
    "ordinary surname": "Ms Baker met a baker, and Baker smiled. Baker wanted!",
    "ordinary word": "Baker wanted, apply to the Baker.",
    "phones": "(202) 555-0143 | (302) 555-0143 | 202 555 0143 | 020 7946 0958 | +44 (0)20 7946 0958 | +442079460958",
    "streets": "12 Main Street | 12 Main Avenue | 12 Main Ave",
    "by kinship": "with my sister Isaben and her husband, Ilma",
    "speaker": "It rained. Oksan replied that she did not mind.",
    "place": "They flew to Porto Velmo.",
    "place again": "It rains in Porto Velmo, and snows near Porto Velmo.",
    "time": "at 1700000000000 ms",
}


def generate_labelled_corpus(n_documents):
    """Generate texts with each name annotated as ``<name>``. Names are random syllables, so no gazetteer contains them."""
    rng = Random(7)

    def generate_name(_match=None):
        return "".join(
            rng.choice("bdghjkmrtvwz") + rng.choice("aeiouy") for _ in range(4)
        ).capitalize()

    def generate_sentence():
        if rng.random() < 0.5:
            return re.sub(
                "{T}", generate_name, rng.choice(NON_PERSON_TEMPLATES)
            ).format(U=generate_name().upper())
        return rng.choice(PERSON_TEMPLATES).format(
            G=f"<{generate_name()}>",
            S=f"<{generate_name()}>",
            U=f"<{generate_name().upper()}>",
        )

    return [
        "\n".join(generate_sentence() for _ in range(6)) for _ in range(n_documents)
    ]


def unmarked(text):
    return re.sub("[<>]", "", text)


def gender_of(given_name):
    listed_genders = [
        gender
        for gender in (FEMALE, MALE)
        if given_name.lower() in GIVEN_NAMES["LATIN", gender]
    ]
    return (
        listed_genders[0]
        if listed_genders
        else {"lia": FEMALE, "rio": MALE}[given_name[-3:]]
    )


@pytest.fixture(scope="module")
def replaced(spark):
    result = sorted(
        pseudonymise(documents(spark, list(enumerate(CASES.values()))), KEY).collect()
    )
    return dict(zip(CASES, (row.text for row in result), strict=True))


def test_name_detection_meets_recall_and_precision_thresholds():
    labelled_texts = generate_labelled_corpus(300)
    expected = [
        name.lower() for text in labelled_texts for name in re.findall("<(.*?)>", text)
    ]
    detected = [
        mention[3]
        for mentions in reference_mentions(list(map(unmarked, labelled_texts)))
        for mention in mentions
    ]
    true_positives = (Counter(detected) & Counter(expected)).total()
    assert true_positives >= 0.95 * len(expected) and true_positives >= 0.8 * len(
        detected
    )


@pytest.mark.parametrize(
    "marked",
    [
        "written by J. R. <Vexley> in 1950",
        "I met <Tovin> on Friday, and saw <Maria> too.",
        "On Monday <Siobhán> <O'Quill> joined the Acme Trading Company.",
        "Prof. Dr. <Mary>-<Jo> <McVexley>-<Quimby>'s talk",
        "Mr. <Le> and <Tovin> <Das> read La Repubblica.",
        "Name: <TOVIN> <VEXLEY>",
        "Kind regards,\n<Tovin>",
        "ayer vi a <Iñigo> <Zubarán> en Madrid",
        '"Not yet," said <Vexley>, who chairs the Finance Committee.',
        "Thanks to <Tovin>, <Isaben> and <Oksan> for their help.",
        "Name: <Vexley>, <Tovin>",
        "Judge <Vexley> and Senator <Tovin> <King> agreed.",
        "A boy named <Tovin> slept in <Isaben> <Vexley>'s barn.",
        "as <Vexley> et al. show",
        "Cheers,\n<Tovin>",
        "She moved to New York and later to Paris.",
        "the U.S. Army and Vitamin C. Then more.",
    ],
)
def test_detects_names_in_single_sentence_corpus(marked):
    (mentions,) = reference_mentions([unmarked(marked)])
    assert [mention[3] for mention in mentions] == re.findall("<(.*?)>", marked.lower())


def test_spark_surrogates_match_reference(cluster_like):
    non_latin_texts = [
        "السيدة مريم الحداد",
        "وصل الحداد",
        "王小雨女士 王小雨 王先生",
        "это Иван Петров",
        "Петров ушёл",
    ]
    texts = [
        *map(unmarked, generate_labelled_corpus(60)),
        *CASES.values(),
        *non_latin_texts,
        *(text for _, text in EDGE_CASE_ROWS),
    ]
    texts += [CASES["by his surname"]] * 40
    expected = [
        (doc_id, *result)
        for doc_id, result in enumerate(reference_pseudonymise(texts, KEY))
    ]
    assert_rows_equal(
        pseudonymise(documents(cluster_like, list(enumerate(texts))), KEY), expected
    )


def test_unlisted_names_get_surrogates_of_same_gender(replaced):
    male_name, male_surname, verb, female_name, female_surname = replaced[
        "unlisted"
    ].split()
    label, given_name, surname = replaced["label"].split()
    assert (verb, label, *map(gender_of, (male_name, female_name, given_name))) == (
        "met",
        "Name:",
        MALE,
        FEMALE,
        FEMALE,
    )
    assert (
        len({male_surname, female_surname, surname} - {"Johnson", "Wilson", "Schmidt"})
        == 3
    )


def test_gender_is_resolved_per_person(replaced):
    female_name, male_name = (
        replaced[case].split(maxsplit=1)[1] for case in ("her", "him")
    )
    assert (gender_of(female_name.split()[0]), gender_of(male_name.split()[0])) == (
        FEMALE,
        MALE,
    )
    assert replaced["both untitled"] == f"we saw {female_name} and {male_name}"
    given_name, surname, *_ = replaced["by his surname"].split()
    assert (
        replaced["by his surname"]
        == f"{given_name} {surname} came. Mr. {surname} left, and {given_name} waved."
    )
    assert gender_of(given_name) == MALE
    assert [
        gender_of(given_name) for given_name in replaced["by pronouns"].split()[:6:5]
    ] == [MALE, FEMALE]


def test_standalone_name_gender_prefers_kinship_and_pronouns_over_suffix(replaced):
    sister, husband = replaced["by kinship"].split()[3::4]
    assert [*map(gender_of, (sister, husband, replaced["speaker"].split()[2]))] == [
        FEMALE,
        MALE,
        FEMALE,
    ]


def test_span_used_as_place_in_other_documents_is_not_replaced(replaced):
    assert reference_mentions([CASES["place"]]) != [[]]
    assert all(replaced[case] == CASES[case] for case in ("place", "place again"))


def test_surname_is_replaced_across_documents_unless_common_word(replaced):
    quimby = replaced["her"].split()[-1]
    baker = replaced["ordinary surname"].split()[1]
    assert replaced["surname alone"] == f"{quimby} was late. {quimby.upper()}'S fault."
    assert (
        replaced["ordinary surname"]
        == f"Ms {baker} met a baker, and {baker} smiled. Baker wanted!"
    )
    assert baker != "Baker" and all(
        replaced[case] == CASES[case] for case in ("ordinary word", "epithet", "time")
    )


def test_surrogate_keys_include_full_phone_number_and_street_type(replaced):
    phone, other_area, reformatted, national, international, compact = replaced[
        "phones"
    ].split(" | ")
    assert phone[-8:] != other_area[-8:] and re.findall(r"\d", phone) == re.findall(
        r"\d", reformatted
    )
    assert (
        re.fullmatch(r"0\d\d \d{4} \d{4}", national)
        and re.sub(r"\(0\)| ", "", international) == compact
    )
    assert not re.search("0143|0958", replaced["phones"]) and international.startswith(
        "+44 (0)"
    )
    street, avenue, abbreviated_avenue = replaced["streets"].split(" | ")
    assert (
        street.removesuffix("Street")
        != avenue.removesuffix("Avenue")
        == abbreviated_avenue.removesuffix("Ave")
    )


def get_join_output_row_counts(plan):
    row_counts = (
        [plan.metrics().apply("numOutputRows").value()]
        if "Join" in plan.nodeName()
        else []
    )
    children = map(plan.children().apply, range(plan.children().size()))
    return row_counts + [
        count for child in children for count in get_join_output_row_counts(child)
    ]


def test_each_word_is_joined_once_regardless_of_partition_count(spark):
    session = new_session_with_settings(spark, {"spark.sql.adaptive.enabled": "false"})
    docs = documents(
        session,
        [(n, f"Rose saw the Baker, a baker and rose {n}.") for n in range(40)],
        partitions=8,
    )
    usage = count_word_usage(
        docs,
        make_df(
            session,
            "word string",
            [("rose",), ("baker",), ("baker",), ("absent",), (None,)],
        ),
    )
    assert_rows_equal(
        usage.collect(), [("rose", 40, 40, 0, 0), ("baker", 40, 40, 40, 40)]
    )
    assert get_join_output_row_counts(usage._jdf.queryExecution().executedPlan()) == [2]
