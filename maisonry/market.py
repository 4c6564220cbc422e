"""Market data coverage: departments, register years and loan terms."""

from collections.abc import Iterable

# Departments whose sales are recorded in a local land registry instead of the national register.
EXCLUDED_DEPARTMENTS = ("57", "67", "68", "976")

# Mainland codes, with Corsica (formerly 20) as 2A and 2B, and the overseas departments.
_ALL_DEPARTMENTS = (
    *(f"{number:02d}" for number in range(1, 96) if number != 20),
    *("2A", "2B", "971", "972", "973", "974", "976"),
)
COVERED_DEPARTMENTS = tuple(
    code for code in _ALL_DEPARTMENTS if code not in EXCLUDED_DEPARTMENTS
)

# Default scope of a reload: the departments of the three largest cities.
DEFAULT_DEPARTMENTS = ("75", "69", "13")
DEFAULT_YEAR = 2025

# Loan terms in years; the 20-year loan is the market benchmark.
TERMS = (10, 15, 20, 25)
STANDARD_TERM = 20


def normalise_departments(departments: Iterable[str]) -> list[str]:
    """Trim and zero-pad user-supplied department codes to match the register's format."""
    return [str(code).strip().rjust(2, "0") for code in departments]
