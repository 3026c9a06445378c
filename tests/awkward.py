"""Small synthetic input tables that cover edge cases for the tests."""

import random
from datetime import UTC, datetime, timedelta

from forecourt.models.stored_network import NUMERIC_INPUTS
from forecourt.operators.pictures import FILTER_INPUTS
from forecourt.sources.tables import TABLE_SCHEMAS
from tests.support import write_table

NAN, INF = float("nan"), float("inf")

# The misspellings, stray characters and malformed units below are intentional.
EDGE_CASE_VALUES = {
    "bodytype": ["седан", "Седан", "седан ", "", "купе", None],
    "brand": ["ALFA", "BETA", "alfa", "\U0001f697", "Ａ", None],
    "color": ["чёрный", "чёрный", "белый", "ПОДЪЁМЬ", None],
    "enginedisplacement": [
        "2.0 LTR",
        "undefined LTR",
        "Undefined LTR",
        " 1.6 LTR",
        "2,0 LTR",
        "3 LTR",
        "1. LTR",
        "4.45  LTR",
        "LTR",
        None,
    ],
    "enginepower": [
        "190 BHP",
        "90 л.с",
        "184.5 BHP",
        "1234567890 BHP",
        "75\n BHP",
        "",
        " 300 N12",
        None,
    ],
    "fueltype": ["бензин"],
    "mileage": [0, -1, -7, 1, 2, 15_000, 120_500, 999_999, None],
    "modeldate": [1975, 2005, 2012, 2019, 2020, 2021, None],
    "model_info": ["TARVO", "TARVO", "TARVO", "tarvo", "D'OR", "X=1", "", None],
    "name": [
        "K22 2.0d AT",
        "2.0 AT 4WD",
        "Terra 4WD",
        "Electro AT",
        "🚗 A\n 1.6 AT",
        " AT",
        "",
        None,
    ],
    "numberofdoors": [0, 2, 4, 5, None],
    "productiondate": [2010, 2011, 2020, -1, None],
    "vehicleconfiguration": [None],
    "vehicletransmission": ["автоматическая", "вариатор"],
    "vladelzy": ["1\xa0владелец", "2\xa0владельца", "3 или более", "3 или более", None],
    "vladenie": [
        "3 года и 2 месяца",
        "8 месяцев",
        "5 лет",
        "нет",
        "",
        "почти 3 года",
        "1 и 2 или 3 мес",
        "999999999 лет",
        "99999999999999999999 мес",
        "007 Мес",
        None,
        None,
    ],
    "pts": ["Оригинал", "Дубликат", None],
    "privod": ["полный", "задний"],
    "rul": ["Левый", "Правый", None],
}
PRICES = [0.0, -0.0, -4500.0, NAN, INF, -INF, None, 25_000.0, 35_000.0, 1e6, 1e6, 4e7]
SHAPES = [(6, 8, 3), (5, 3, 1), (1, 1, 3), (2, 9, 3), (3, 3, 3)]
PHRASES = [
    "Оооочень ХОРОШИЙ класс, 2008 г.в.!!!",
    "it's",
    "snake_case_word",
    "ΟΔΟΣ",
    "İstanbul",
    "м²",
    "۱۲۳",
    "ёлка",
    "🚗🚗🚗",
    "𝐀𝐀𝐀𝐀бв",
    "\n\n\n",
    "\r\r\r\n",
    "\t\t\t",
    "а\xa0бвг где",
    "очень",
    "машины",
    "машину",
    "колёса",
    "салона",
    "битая",
    "___",
    "ааа",
    "the",
]


def write_edge_case_tables(folder):
    rng = random.Random(7)
    rare_words = ["".join(rng.choices("бвгдклмнаоуи", k=5)) for _ in range(400)]

    def make_listing(sell_id):
        length = rng.choice([0, 1, 5, 30, 30, 400])
        text = " ".join(
            rng.choice(rng.choice([PHRASES, rare_words])) for _ in range(length)
        )
        return {
            name: rng.choice(values) for name, values in EDGE_CASE_VALUES.items()
        } | {
            "sell_id": sell_id,
            "description": rng.choice([text, text, text, None]),
            "price": rng.choice(
                [rng.choice(PRICES), *(rng.randrange(200, 900) * 1001.0,) * 2]
            ),
        }

    train = [make_listing(sell_id) for sell_id in [*range(-2, 200), 2**40, 2**62]]
    # Simulate key skew: one listing accounts for a third of the table.
    train += [
        train[5] | {"sell_id": 7777, "vladelzy": "3 или более"}
    ] * 100 + rng.sample(train, 9)
    test = [make_listing(sell_id) for sell_id in range(190, 240)]
    test[0] |= {
        "fueltype": "газ",
        "model_info": "NEW",
        "privod": None,
        "vladelzy": "3 или более",
    }
    rng.shuffle(train)
    write_table(folder, "train_listings", train)
    write_table(folder, "test_listings", test)
    template = [{"sell_id": sell_id, "price": 1.0} for sell_id in range(192, 245)]
    write_table(folder, "submission_template", template)
    write_table(folder, "photos", _make_photos(rng))
    write_table(folder, "submitted_prices", _make_price_lines(rng, range(185, 240)))
    write_table(
        folder, "backtest_prices", _make_price_lines(rng, [*range(150, 205), 7777])
    )
    write_table(
        folder,
        "stopwords",
        [
            {"word": word, "lang": lang}
            for word in ("очень", "the", "Класс")
            for lang in ("a", "b")
        ],
    )
    lemmas = [
        ("машины", "машина", 1),
        ("машины", "машина", 1),
        ("машины", "маш", 2),
        ("машину", "яя", 3),
        ("машину", "машина", 3),
        ("колёса", "очень", 1),
        ("очень", "весьма", -1),
        ("салона", "Салон-люкс", 1),
        ("битая", "не целая", 1),
        ("хороший", "", 1),
    ]
    write_table(
        folder,
        "lemmas",
        [dict(zip(("word", "lemma", "choice"), row)) for row in lemmas],
    )
    write_table(folder, "model_weights", _make_weights(rng))


def _make_photos(rng):
    def make_photo(sell_id):
        height, width, channels = rng.choice(SHAPES)
        pixels = rng.randbytes(height * width * channels)
        invalid_fields = rng.choice(
            [{}] * 12
            + [
                {"pixels": None},
                {"pixels": pixels[1:]},
                {"height": -height, "width": -width},
            ]
            + [{"channels": None}, {"height": 2**31 - 1, "width": 2**31 - 1}]
        )
        dimensions = {"height": height, "width": width, "channels": channels}
        return {"sell_id": sell_id, "pixels": pixels} | dimensions | invalid_fields

    photos = [make_photo(sell_id) for sell_id in [*range(20, 225), 9999]]
    hot_key_photo = {
        "sell_id": 7777,
        "height": 4,
        "width": 4,
        "channels": 3,
        "pixels": rng.randbytes(48),
    }
    return photos + rng.sample(photos, 9) + [hot_key_photo] * 100


def _make_price_lines(rng, sell_ids):
    start = datetime(2020, 3, 1, 23, 30, tzinfo=UTC)
    rows = [
        {
            "sell_id": sell_id,
            "model_name": model,
            "price": rng.choice(
                [rng.choice(PRICES), *(rng.randrange(40, 4000) * 5000.0,) * 3]
            ),
            "written_at": start + timedelta(hours=rng.choice([0, 0, 1, 30])),
        }
        for sell_id in sell_ids
        for model in ("trees", "dense", "text", "multimodal", "Trees")
        for _ in range(rng.choice([0, 1, 1, 1, 1, 2, 2, 4]))
    ]
    return rows + rng.sample(rows, 20)


def _make_weights(rng):
    def make_layer(model, layer, from_units, to_units):
        pairs = [
            (from_unit, to_unit) for from_unit in from_units for to_unit in to_units
        ]
        return [
            (model, layer, *pair, rng.uniform(-1, 2))
            for pair in pairs
            if rng.random() < 0.8
        ]

    indicators = [
        "brand=ALFA",
        "model_info=X=1",
        "bodytype=",
        "pts",
        "rul=Левый",
        "nothing",
    ]
    rows = [
        *make_layer("price", 0, NUMERIC_INPUTS[1:], ["centre", "spread"]),
        ("price", 0, NUMERIC_INPUTS[0], "centre", 5.0),
        ("price", 0, NUMERIC_INPUTS[0], "spread", 0.0),
        *make_layer(
            "price", 1, ["bias", *NUMERIC_INPUTS, *indicators], ["a0", "a1", "a2"]
        ),
        *make_layer("price", 2, ["bias", "a0", "a1", "a2", "a9"], ["b0", "b1"]),
        *make_layer("price", 3, ["bias", "b0", "b1"], ["price", "other"]),
        *make_layer("photo", 1, ["bias", *FILTER_INPUTS, "3,0,0"], ["f0", "f1"]),
        ("photo", 1, "stray", "f2", 1.0),
        ("photo", 1, "bias", "f3", -0.5),
        ("photo", 1, "1,1,2", "f3", 1.0),
        ("photo", 2, "f0", "g0", 1.0),
    ]
    return [dict(zip(TABLE_SCHEMAS["model_weights"], row)) for row in rows]
