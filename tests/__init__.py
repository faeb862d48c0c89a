"""Library tests. All rows they generate are synthetic."""

import pytest

pytest.register_assert_rewrite("tests.support.compare")
