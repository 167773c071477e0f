"""Licence notices in texts that are made up for the test."""

from brewscope.llm import license_scan


def test_notices_are_found_and_prose_is_not(spark):
    rows = [
        (1, "Some words here.\nLicensed under the Apache License, Version 2.0.\nmore"),
        (2, "(c) 2021 Somebody. All rights reserved."),
        (3, "this work is LICENSED under the gnu general public license version 3"),
        (4, "licensed under cc by-nc 4.0\n\nReleased under the MIT License."),
        (5, "The license plate of the car was under the snow, and all of the people in the city have rights."),
        (6, None),
        (7, ""),
        (8, "of the and in the work is a person with the public of this " * 2000),
        (9, "Licensed under CC BY-SA 4.0"),
        (10, "Licensed under CC BY 4.0"),
    ]
    rows.append(rows[1])
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, notice string")
    found = [(r.doc_id, r.line_no, r.license) for r in license_scan.find_notices(docs).collect()]
    assert sorted(found) == [
        (1, 2, "apache-2.0"), (2, 1, "all-rights-reserved"), (2, 1, "all-rights-reserved"), (3, 1, "gpl"), (4, 1, "cc-by-nc"), (4, 3, "mit"),
        (9, 1, "cc-by-sa"), (10, 1, "cc-by"),
    ]
    assert license_scan.find_notices(docs.limit(0)).count() == 0


def test_notices_over_several_lines(spark):
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal"""
    bsd = """# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions are met:"""
    gpl = """ * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by"""
    mpl = """// This Source Code Form is subject to the terms of the Mozilla Public
// License, v. 2.0. If a copy of the MPL was not distributed with this"""
    narrow = "\n".join(mit.split()[:20])
    texts = [f"Title\n\n{n}\nwords\nReleased under the MIT License" for n in (mit, bsd, gpl, mpl, narrow)]
    found = license_scan.find_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    kinds = ["mit", "bsd", "gpl", "mpl-2.0", "mit"]
    assert sorted((r.doc_id, r.line_no, r.license) for r in found) == sorted(
        x for i, kind in enumerate(kinds) for x in [(i, 3, kind), (i, texts[i].count("\n") + 1, "mit")]
    )
    assert {r.notice for r in found if r.doc_id == 0} == {mit, "Released under the MIT License"}


def test_titles_and_identifiers(spark):
    marks = {
        "SPDX-License-Identifier: MIT": "mit",
        "// SPDX-License-Identifier: Apache-2.0": "apache-2.0",
        "# SPDX-License-Identifier: BSD-3-Clause": "bsd",
        "MIT License": "mit",
        "Apache License\tVersion 2.0, January 2004": "apache-2.0",
        "ISC License": "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose": None,
        "Distributed under the Boost Software License, Version 1.0.": "boost",
        "Eclipse Public License - v 2.0": "eclipse",
        "Distributed under the MIT license": "mit",
        "The driver had no license, and the public was in the garden of the foundation.": None,
        "He lost his identifier and the version of the software that he had.": None,
    }
    docs = spark.createDataFrame(list(enumerate(marks)), "doc_id long, text string")
    found = {r.doc_id: r.license for r in license_scan.find_notices(docs).collect()}
    assert found.pop(6, "unknown") == "unknown"
    assert found == {i: family for i, family in enumerate(marks.values()) if family}
