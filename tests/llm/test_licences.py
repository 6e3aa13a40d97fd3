from importlib.resources import files

from ledgerspark.llm.licences import ISC, MIT, find_licences


def test_spellings_of_one_licence(spark):
    texts = [MIT, "Copyright (c) 2020 Somebody\n\n" + MIT.upper().replace(",", " ,"), MIT.replace("sublicense", "sublicence").replace(" ", "\n"),
             "MIT Licence\n(c) 1999 X\n" + MIT, ISC, MIT + " And more.", None, "", "x",
             "Prose.\nreleased under the  MIT Licence\nMore.\nLicensed under CC BY-NC 4.0.", "Prose. Released under the MIT License."]
    rows = find_licences(spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, digest int")).orderBy("doc_id").collect()
    assert [r.text_licence for r in rows] == ["MIT"] * 4 + ["ISC"] + [None] * 6
    assert [r.notices for r in rows[6:]] == [[], [], [], ["CC-BY-NC-4.0", "MIT"], []]
    assert find_licences(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_whole_texts_of_common_licences(spark):
    texts = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in files("ledgerspark.llm").joinpath("licence_texts").iterdir()}
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "BSD-2-Clause", "BSD-3-Clause"} <= set(texts)
    rows = [*texts.items(), ("MIT", "The MIT License (MIT)\n\nCopyright (c) 2020 Somebody\n\n" + MIT),
            ("Apache-2.0", texts["Apache-2.0"].split("END OF TERMS")[0]), ("GPL-2.0", texts["GPL-2.0"].replace("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA", "<https://fsf.org/>"))]
    got = find_licences(spark.createDataFrame([(i, t) for i, (_, t) in enumerate(rows)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.text_licence for r in got] == [name for name, _ in rows]


def test_only_the_copyright_statement_is_dropped(spark):
    folder = files("ledgerspark.llm").joinpath("licence_texts")
    flat = lambda name: " ".join(folder.joinpath(f"{name}.txt").read_text("utf-8").split())
    one_line = " ".join(MIT.split())
    whole = [("MIT", f"Copyright (c) 2020 X. {one_line}"), ("MIT", f"MIT License Copyright (c) 2020-2021 Jane Doe, Acme Inc. All rights reserved. {one_line}"),
             ("MIT", "Copyright Jane Doe and others, 2020\n(c) John Doe\n" + MIT.replace("NONINFRINGEMENT", "NON-INFRINGEMENT")),
             *((name, flat(name)) for name in ("Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-1.1", "MPL-2.0", "GFDL-1.3")),
             ("Apache-2.0", flat("Apache-2.0").replace("[yyyy] [name of copyright owner]", "2020 Acme Inc.")),
             ("BSD-3-Clause", "Copyright 2020 Acme Inc. All rights reserved. " + flat("BSD-3-Clause").replace("the University", "Acme Inc."))]
    prose = ["Copyright 2021 X. Licensed under the Apache License, Version 2.0.", "Copyright 2021 Acme. One story.", "Copyright 2021 Acme. Another story.", "copyright", "2020 (c)"]
    texts = [t for _, t in whole] + prose
    got = find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.text_licence for r in got[:len(whole)]] == [name for name, _ in whole]
    assert got[len(whole)].notices == ["Apache-2.0"]
    assert got[len(whole) + 1].text_digest != got[len(whole) + 2].text_digest
