"""Common license notices, used as the default templates for license scanning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Each entry is (template name, SPDX license identifier, published notice text).
TEMPLATES = (
    ("all-rights-reserved", "LicenseRef-Proprietary", "All rights reserved."),
    (
        "apache-2.0-line",
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0.",
    ),
    (
        "apache-2.0-header",
        "Apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
        file except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to
        in writing, software distributed under the License is distributed on an "AS IS" BASIS,
        WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License
        for the specific language governing permissions and limitations under the License.""",
    ),
    (
        "bsd-conditions",
        "BSD-2-Clause",
        """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: 1. Redistributions of source
        code must retain the above copyright notice, this list of conditions and the following
        disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
        this list of conditions and the following disclaimer in the documentation and/or other
        materials provided with the distribution.""",
    ),
    (
        "bsd-endorsement-clause",
        "BSD-3-Clause",
        """nor the names of its contributors may be used to endorse or promote products derived
        from this software without specific prior written permission.""",
    ),
    ("cc-by-4.0-line", "CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("cc-by-nc-4.0-line", "CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("cc-by-nd-4.0-line", "CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("cc-by-sa-4.0-line", "CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("cc0-1.0-name", "CC0-1.0", "CC0 1.0 Universal Public Domain Dedication"),
    ("gpl-2.0-name", "GPL-2.0-only", "GNU General Public License, version 2"),
    ("gpl-3.0-name", "GPL-3.0-only", "GNU General Public License, version 3"),
    (
        "gpl-2.0-later",
        "GPL-2.0-or-later",
        "Free Software Foundation; either version 2 of the License",
    ),
    (
        "gpl-3.0-later",
        "GPL-3.0-or-later",
        "Free Software Foundation, either version 3 of the License",
    ),
    (
        "isc-grant",
        "ISC",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    ),
    ("mit-line", "MIT", "Released under the MIT License."),
    (
        "mit-grant",
        "MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software.""",
    ),
    (
        "mpl-2.0-header",
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    (
        "unlicense-dedication",
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)


def load_default_templates(spark: SparkSession) -> DataFrame:
    """Return `TEMPLATES` as a DataFrame with columns `template`, `license` and `text`."""
    rows = F.array(*(F.struct(*map(F.lit, template)) for template in TEMPLATES))
    return spark.tvf.inline(rows).toDF("template", "license", "text")
