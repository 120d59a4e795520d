"""Test license detection on realistic source file headers. Projects and authors are fictional."""

from contrail.llm.licenses import scan_licenses
from tests.llm.texts import documents, random_text, with_conflicting_columns
from tests.rows import make_df, collect_sorted

GNU_HEADER = """
 * Copyright (C) 2019 The Pebble Authors
 *
 * {subject} is free software; you can redistribute it and/or modify it under
 * the terms of the GNU {kind}General Public License as published by the Free
 * Software Foundation; either version {version} of the License, or (at your option)
 * any later version.
 *
 * {subject} is distributed in the hope that it will be useful, but WITHOUT ANY
 * WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR
 * A PARTICULAR PURPOSE.  See the GNU {kind}General Public License for more details.
"""
BSD_2_CLAUSE_TEXT = """
Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
{} Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
{} Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
BSD_3_CLAUSE_TEMPLATE = f"""{BSD_2_CLAUSE_TEXT}
{{}} Neither the name of Pebble Works nor the names of its contributors may be
   used to endorse or promote products derived from this software without
   specific prior written permission.
"""
MIT_TEXT = """
Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
"""
APACHE_HEADER = """
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# Unless required by applicable law or agreed to in writing, software
# distributed under the License is distributed on an "AS IS" BASIS,
"""


def make_gnu_header(kind, version, subject="This program"):
    return GNU_HEADER.format(kind=kind, version=version, subject=subject)


CASES = [
    (make_gnu_header("", "2"), ["GPL-2.0"]),
    (make_gnu_header("", "3", "Pebble"), ["GPL-3.0"]),
    (make_gnu_header("Lesser ", "2.1", "This library"), ["LGPL-2.1"]),
    (make_gnu_header("Lesser ", "3"), ["LGPL-3.0"]),
    (make_gnu_header("Library ", "2"), ["LGPL-2.0"]),
    (make_gnu_header("Affero ", "3"), ["AGPL-3.0"]),
    (make_gnu_header("", "1"), []),
    (make_gnu_header("", "2") + make_gnu_header("", "3"), ["GPL-2.0", "GPL-3.0"]),
    (BSD_2_CLAUSE_TEXT.format("1.", "2."), ["BSD-2-Clause"]),
    (BSD_2_CLAUSE_TEXT.format(*"**"), ["BSD-2-Clause"]),
    (BSD_3_CLAUSE_TEMPLATE.format("1.", "2.", "3."), ["BSD-3-Clause"]),
    (BSD_3_CLAUSE_TEMPLATE.format(*"***"), ["BSD-3-Clause"]),
    (MIT_TEXT, ["MIT"]),
    (APACHE_HEADER, ["Apache-2.0"]),
    (APACHE_HEADER.replace("Apache", "Educational Community"), []),
    (APACHE_HEADER + MIT_TEXT, ["Apache-2.0", "MIT"]),
    ("// SPDX-License-Identifier: MIT", ["MIT"]),
    ("/* SPDX-License-Identifier: GPL-2.0-only */", ["GPL-2.0"]),
    ("# SPDX-License-Identifier: LGPL-2.1-or-later", ["LGPL-2.1"]),
    ("SPDX-License-Identifier: BSD-3-Clause", ["BSD-3-Clause"]),
    ("SPDX-License-Identifier: CC-BY-NC-SA-4.0", ["CC-BY-NC-SA-4.0"]),
]


def test_each_notice_matches_only_expected_licenses(spark):
    rows = [
        (n, f"{random_text(n, n)}\n{text}\n{random_text(-n, 50)}")
        for n, (text, _) in enumerate(CASES)
    ]
    expected = [(n, name) for n, (_, names) in enumerate(CASES) for name in names]
    assert (
        collect_sorted(scan_licenses(documents(spark, rows)), "doc_id", "license")
        == expected
    )


def test_dataframe_templates_support_required_phrases_and_ties(spark):
    terms = f"{random_text(1, 30)} %s {random_text(2, 30)}"
    templates = [
        ("A", terms % "{red}"),
        ("B", terms % "{red}"),
        ("C", terms % "{blue}"),
    ]
    templates_df = make_df(
        spark, [*templates, ("D", None), (None, terms)], "license string, text string"
    )
    rows = [(1, terms % "red"), (2, terms % "green"), (3, terms % "blue")]
    result_df = scan_licenses(
        documents(spark, rows),
        with_conflicting_columns(templates_df, "passage", "doc_id"),
    )
    assert collect_sorted(result_df) == [(1, "A", 1), (1, "B", 1), (3, "C", 1)]
