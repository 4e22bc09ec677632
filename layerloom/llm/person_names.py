"""Detect person names in Latin, Cyrillic and Greek script, and generate surrogate names of the same form."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from random import Random
from typing import NamedTuple


class ScriptLexicon(NamedTuple):
    """Name components for one script, as space-separated lists. Dict keys are genders: "f", "m" or "" (neutral)."""

    given_names: dict[str, str]
    titles: dict[str, str]
    consonants: str
    vowels: str
    given_endings: dict[str, str]
    family_endings: dict[str, str]


# Common given names and titles, plus the letters and typical suffixes used to generate synthetic names.
SCRIPTS = {
    "latin": ScriptLexicon(
        {
            "f": "Alice Amelia Anna Barbara Camille Carmen Charlotte Claire Elena Elizabeth Emily Emma Fatima Hannah "
            "Isabel Jane Jennifer Jessica Julia Laura Linda Lucía Maria María Marie Mary Monika Olivia Patricia "
            "Priya Sabine Sarah Sophie Susan Ursula",
            "m": "Ahmed Andreas Antonio Bob Carlos Charles Daniel David François Hans Henry Jacques James Javier John "
            "José Joseph Juan Jürgen Klaus Luis Michael Miguel Mohammed Nicolas Oliver Paul Peter Pierre Richard "
            "Robert Stefan Thomas William Wolfgang",
        },
        {
            "f": "Mrs Ms Miss Frau Madame Mme Señora Sra",
            "m": "Mr Herr Herrn Monsieur Señor Sr",
            "": "Dr Prof",
        },
        "b d f g h j k l m n p r s t v z",
        "a e i o u",
        {"f": "la na ra sia tte", "m": "do n rd s vin", "": "n x y"},
        {"": "ley mann rez son ton"},
    ),
    "cyrillic": ScriptLexicon(
        {
            "f": "Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
            "m": "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Пётр Сергей",
        },
        {"f": "Госпожа", "m": "Господин"},
        "б в г д з к л м н п р с т ф ш",
        "а е и о у",
        {"f": "на ла рия", "m": "мир слав дий"},
        {"": "ков лин нов рев"},
    ),
    "greek": ScriptLexicon(
        {
            "f": "Αικατερίνη Βασιλική Ελένη Μαρία Σοφία",
            "m": "Γεώργιος Γιάννης Δημήτρης Κώστας Νίκος",
        },
        {"f": "Κυρία", "m": "Κύριος"},
        "β γ δ θ κ λ μ ν π ρ σ τ φ χ",
        "α ε ι ο",
        {"f": "νία ρίνη", "m": "νης ριος"},
        {"f": "πούλου δάκη", "m": "πουλος δάκης"},
    ),
}

GIVEN_NAMES = {
    name: gender
    for script in SCRIPTS.values()
    for gender, names in script.given_names.items()
    for name in names.split()
}

_TITLES = {
    title: gender
    for script in SCRIPTS.values()
    for gender, titles in script.titles.items()
    for title in titles.split()
}
_CAPITAL = "[A-ZÀ-ÖØ-ÞĆČŁŚŠŻŽΆ-ΩЁА-Я]"
_CAPITALISED = re.compile(rf"{_CAPITAL}[^\W\d_]+")
_FEMININE_FAMILY_NAME = re.compile(r"(?<=ов|ев|ёв|ин)а$")
_LISTED_ATTEMPTS = 2
_ATTEMPTS_PER_SYLLABLE = 6

# RE2 has a fixed memory budget per pattern. A much longer list would slow matching and eventually fail to compile.
_MAX_PREFILTER_NAMES = 300


def find_names(
    text: str, given_names: Mapping[str, str]
) -> Iterator[tuple[int, int, str]]:
    """Yield the start, end and form (role, script and gender) of each name part in ``text``.

    A name is a known given name or title followed by capitalised words. Its parts are then matched throughout
    the text, so "Ms. Weber" and a standalone "Anna" are linked to "Anna Weber". The feminine suffix of a
    Cyrillic family name is excluded from its span, so the masculine and feminine variants share one surrogate.
    """
    unique_words = set(_CAPITALISED.findall(text))
    if given_names.keys().isdisjoint(unique_words) and _TITLES.keys().isdisjoint(
        unique_words
    ):
        return
    words = [
        word
        for word in _CAPITALISED.finditer(text)
        if not text[word.start() - 1 : word.start()].isalnum()
    ]
    form_by_stem: dict[str, str] = {}
    for i in range(len(words)):
        for part, form in _parse_name(words[i : i + 4], given_names):
            form_by_stem.setdefault(_stem(part, form), form)
    for word in words:
        for stem in (word[0].lower(), _stem(word[0], "family")):
            if stem in form_by_stem:
                yield word.start(), word.end() - len(word[0].lower()) + len(
                    stem
                ), form_by_stem[stem]
                break


def build_name_prefilter(given_names: Mapping[str, str]) -> str:
    """Build an RE2 pattern that matches any text containing a name: a title or given name, then a capital letter.

    If there are too many given names to list, any capitalised word is treated as one.
    """
    name_patterns = sorted(filter(_CAPITALISED.fullmatch, given_names))
    if len(name_patterns) > _MAX_PREFILTER_NAMES:
        name_patterns = [f"{_CAPITAL}[^ .]+"]
    prefixes = [
        *(rf"{title}\.? " for title in _TITLES),
        *(f"{name}[ -]" for name in name_patterns),
    ]
    return f"(?:{'|'.join(prefixes)}){_CAPITAL}"


def make_name(form: str, random: Random, attempt: int) -> str:
    """Generate a lowercase name for ``form``. Early attempts use real given names; later ones get longer."""
    role, script_name, gender = form.split(":")
    script = SCRIPTS[script_name]
    if role == "given" and gender and attempt < _LISTED_ATTEMPTS:
        return random.choice(script.given_names[gender].split()).lower()
    endings = script.given_endings if role == "given" else script.family_endings
    syllables = [script.consonants, script.vowels] * (
        2 + attempt // _ATTEMPTS_PER_SYLLABLE
    )
    ending_options = endings.get(gender) or " ".join(endings.values())
    return "".join(
        random.choice(options.split()) for options in [*syllables, ending_options]
    )


def _parse_name(
    words: list[re.Match], given_names: Mapping[str, str]
) -> Iterator[tuple[str, str]]:
    """Yield each name part and its form, if the first of the capitalised ``words`` starts a name."""
    first_word = words[0][0]
    gender = _TITLES.get(first_word, given_names.get(first_word))
    if gender is None:
        return
    parts = [] if first_word in _TITLES else [first_word]
    for prev_word, word in zip(words, words[1:]):
        sep = word.string[prev_word.end() : word.start()]
        if (
            sep not in ((" ", "-") if parts else (" ", ". "))
            or word[0] in (*parts, *_TITLES)
            or word[0].isupper()
        ):
            break
        parts.append(word[0])
    if len(parts) > (first_word not in _TITLES):
        for position, part in enumerate(parts, 1):
            is_given = position < len(parts) and (position == 1 or part in given_names)
            script = "cyrillic" if part >= "Ѐ" else "greek" if part >= "Ͱ" else "latin"
            part_gender = (
                given_names.get(part, gender)
                if is_given
                else gender * (gender in SCRIPTS[script].family_endings)
            )
            yield part, f"{'given' if is_given else 'family'}:{script}:{part_gender}"


def _stem(part: str, form: str) -> str:
    return (
        _FEMININE_FAMILY_NAME.sub("", part.lower())
        if form.startswith("family")
        else part.lower()
    )
