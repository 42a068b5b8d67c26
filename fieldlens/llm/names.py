"""Given names by script and gender, with inflection and keyed pseudonymization."""

from __future__ import annotations

import hmac
import unicodedata
from collections import defaultdict
from collections.abc import Iterable

# Common given names by script and gender.
GIVEN_NAMES = {
    ("latin", "female"): (
        "Alice Amanda Amelia Amy Anna Barbara Beth Camille Carmen Carol Charlotte Claire Claudia Deborah Elena "
        "Elizabeth Emily Emma Fatima Hannah Helen Isabel Jane Jennifer Jessica Julia Karen Katharina Laura Linda Lisa "
        "Lucía Margaret Maria Marie Mary Melissa Michelle Monika Nancy Nathalie Olivia Patricia Priya Rachel Rebecca "
        "Sabine Sandra Sarah Sophie Stephanie Susan"
    ),
    ("latin", "male"): (
        "Ahmed Alexander Andreas Andrew Anthony Antonio Brian Carlos Charles Christopher Daniel David Edward Eric "
        "François George Hans Henry Jacques James Jason Javier John José Joseph Joshua Juan Kenneth Kevin Klaus Louis "
        "Luis Manuel Martin Matthew Michael Miguel Mohammed Nicolas Paul Peter Philippe Pierre Richard Robert Ryan "
        "Stefan Steven Thomas Timothy William Wolfgang"
    ),
    ("cyrillic", "female"): (
        "Анастасия Анна Вера Галина Дарья Екатерина Елена Ирина Людмила Марина Мария Наталья Ольга Светлана Татьяна "
        "Юлия"
    ),
    ("cyrillic", "male"): (
        "Александр Алексей Андрей Борис Виктор Владимир Дмитрий Иван Игорь Максим Михаил Николай Олег Павел Пётр Сергей"
    ),
    (
        "greek",
        "female",
    ): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Ευαγγελία Μαρία Σοφία",
    (
        "greek",
        "male",
    ): "Αθανάσιος Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης Χρήστος",
}

# Russian declension rules: name suffixes -> (number of letters to strip, endings of the five non-nominative cases).
_DECLENSIONS = {
    ("ия",): (1, ("и", "и", "ю", "ей", "и")),
    ("я",): (1, ("и", "е", "ю", "ей", "е")),
    ("га", "ка", "ха", "ша"): (1, ("и", "е", "у", "ой", "е")),
    ("а",): (1, ("ы", "е", "у", "ой", "е")),
    ("й", "ь"): (1, ("я", "ю", "я", "ем", "е")),
    ("вел",): (2, ("ла", "лу", "ла", "лом", "ле")),
    ("ётр",): (3, ("етра", "етру", "етра", "етром", "етре")),
    tuple("бвгдзклмнпрстфх"): (0, ("а", "у", "а", "ом", "е")),
}


class GivenNames:
    """Lowercase lookup of the built-in names and the ``(name, gender)`` pairs in ``extra_names``.

    A name listed more than once keeps its first gender.
    """

    def __init__(self, extra_names: Iterable[tuple[str, str]] = ()) -> None:
        built_in = [
            (name, gender)
            for (_, gender), names in GIVEN_NAMES.items()
            for name in names.split()
        ]
        self._group_of: dict[str, tuple[str, str]] = {}
        for name, gender in [*built_in, *sorted(extra_names)]:
            self._group_of.setdefault(
                name.lower(), (unicodedata.name(name[0], "?").split()[0], gender)
            )
        inflections = {
            form: (name, case)
            for name in self._group_of
            for case, form in enumerate(_inflected_forms(name))
        }
        self._readings = inflections | {name: (name, 0) for name in self._group_of}
        self._exchanges: dict[bytes, dict[str, str]] = {}

    def name_of(self, word: str) -> str | None:
        """Return the base form of ``word``, or ``None`` if it is not a form of a known name."""
        return self._readings.get(word.lower(), (None,))[0]

    def exchange(self, key: bytes, name: str) -> str:
        """Return a pseudonym of the same script and gender. A keyed cyclic permutation keeps the mapping one-to-one."""
        if key not in self._exchanges:
            cycles = defaultdict(list)
            for member in sorted(
                self._group_of,
                key=lambda member: hmac.digest(key, member.encode(), "sha256"),
            ):
                cycles[self._group_of[member]].append(member)
            self._exchanges[key] = {
                original: cycle[i - 1]
                for cycle in cycles.values()
                for i, original in enumerate(cycle)
            }
        return self._exchanges[key][name]

    def inflect_like(self, name: str, word: str) -> str:
        """Inflect ``name`` to match the grammatical case of ``word``, which must be a form of a known name."""
        forms = _inflected_forms(name)
        return forms[self._readings[word.lower()][1] % len(forms)]


def _inflected_forms(name: str) -> list[str]:
    n_strip, endings = next(
        (rule for suffixes, rule in _DECLENSIONS.items() if name.endswith(suffixes)),
        (0, ()),
    )
    return [name, *(name[: len(name) - n_strip] + ending for ending in endings)]
