"""Realistic licence headers with comment markers and project names. All copyright holders are fictional."""

HEADERS = {
    "LGPL-2.1": """
         * This library is free software; you can redistribute it and/or
         * modify it under the terms of the GNU Lesser General Public
         * License as published by the Free Software Foundation; either
         * version 2.1 of the License, or (at your option) any later version.
         *
         * This library is distributed in the hope that it will be useful,
         * but WITHOUT ANY WARRANTY; without even the implied warranty of
         * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the GNU
         * Lesser General Public License for more details.
         *
         * You should have received a copy of the GNU Lesser General Public
         * License along with this library; if not, write to the Free Software
         * Foundation, Inc.""",
    "LGPL-3.0": """
        # Quillmap is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General
        # Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
        # option) any later version.
        # Quillmap is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
        # warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU Lesser General Public License for
        # more details.""",
    "AGPL-3.0": """
        // This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero
        // General Public License as published by the Free Software Foundation, either version 3 of the License, or
        // (at your option) any later version. This program is distributed in the hope that it will be useful, but
        // WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR
        // PURPOSE. See the GNU Affero General Public License for more details. You should have received a copy of the
        // GNU Affero General Public License along with this program.""",
    "GPL-2.0": """
        ;; Quillmap is free software; you can redistribute it and/or modify it under the terms of the GNU General Public
        ;; License as published by the Free Software Foundation; either version 2, or (at your option) any later
        ;; version.""",
    "BSD-2-Clause": """
        Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
        following conditions are met:
          * Redistributions of source code must retain the above copyright notice, this list of conditions and the
            following disclaimer.
          * Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
            following disclaimer in the documentation and/or other materials provided with the distribution.""",
    "Apache-2.0": """
        -- Quillmap Ltd licenses this file to you under the Apache License, Version 2.0 (the "License"); you may not use
        -- this file except in compliance with the License.""",
}
HEADERS[
    "BSD-3-Clause"
] = f"""{HEADERS["BSD-2-Clause"]}
          * Neither the name of Quillmap Ltd nor the names of its contributors may be used to endorse or promote
            products derived from this software without specific prior written permission."""
