"""Licences from notices and from ancestor directories."""

from vintage.llm.license_scan import file_licenses


def test_notices_and_inheritance(spark):
    rows = [("a/LICENSE", "Licensed under the Apache License, Version 2.0."), ("a/b/x.py", "code"),
            ("a/b/c/LICENSE.txt", "x\nReleased under the MIT License.\ny"), ("a/b/c/d/y.py", None), ("z/q.py", ""),
            ("a/own.py", "# This work is licensed under the GNU General Public License, version 3."), (None, "none"),
            ("a/b/x.py", "code"), ("top", "A driving license costs money in most places of the world")]
    got = file_licenses(spark.createDataFrame(rows, "path string, text string")).collect()
    assert len(got) == len(rows)
    found = {r.path: (r.license, r.inherited_from) for r in got}
    assert found == {
        "a/LICENSE": ("Apache-2.0", None), "a/b/x.py": ("Apache-2.0", "a/LICENSE"), "a/b/c/LICENSE.txt": ("MIT", None),
        "a/b/c/d/y.py": ("MIT", "a/b/c/LICENSE.txt"), "z/q.py": (None, None), "a/own.py": ("GPL-3.0", None),
        None: (None, None), "top": (None, None)}


def test_empty_table(spark):
    assert file_licenses(spark.createDataFrame([], "path string, text string")).count() == 0


def test_headers_over_several_lines_licence_titles_and_the_top_directory(spark):
    header = ("# Frobnicator, a tool.\n#\n# This program is free software: you can redistribute it and/or modify\n"
              "# it under the terms of the GNU {}General Public License as published by\n# the Free Software Foundation, "
              "either version {} of the License, or\n# (at your option) any later version.\n#\n# This program is distributed in the "
              "hope that it will be useful,\n# but WITHOUT ANY WARRANTY.\n\nimport os\n")
    copying = ("                    GNU GENERAL PUBLIC LICENSE\n                       Version {}\n\n Everyone is permitted to copy and "
               "distribute verbatim copies\n of this license document, but changing it is not allowed.\n\nconsider it more useful, use the "
               "GNU Lesser General\nPublic License instead of this License.\n")
    rows = [("a/3.py", header.format("", 3)), ("a/2.py", header.format("", 2)), ("a/l.py", header.format("Lesser ", 3)),
            ("b/COPYING", copying.format("2, June 1991")), ("b/x.c", "int x;"), ("c/COPYING", copying.format("3, 29 June 2007")),
            ("LICENSE", "MIT License\n\nCopyright (c) 2020 Someone\n"), ("src/a.py", "x = 1"), ("main.py", None),
            ("d/s.js", "// SPDX-License-Identifier: Apache-2.0\nlet x;")]
    found = {r.path: (r.license, r.inherited_from) for r in file_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert found == {
        "a/3.py": ("GPL-3.0", None), "a/2.py": ("GPL-2.0", None), "a/l.py": ("LGPL-3.0", None), "b/COPYING": ("GPL-2.0", None),
        "b/x.c": ("GPL-2.0", "b/COPYING"), "c/COPYING": ("GPL-3.0", None), "LICENSE": ("MIT", None), "src/a.py": ("MIT", "LICENSE"),
        "main.py": ("MIT", "LICENSE"), "d/s.js": ("Apache-2.0", None)}
