"""One spelling and one unit per pollutant."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Micrograms per cubic metre, with the micro sign (U+00B5).
MICROGRAMS = "\u00b5g/m\u00b3"
#: The same unit with the micro sign, with the Greek mu (U+03BC), and in ASCII.
MICROGRAM_SPELLINGS = (MICROGRAMS, "\u03bcg/m\u00b3", "ug/m3")
#: Grams per mole of the gases that are reported in ppm.
MOLAR_MASS = {"o3": 48.00, "no2": 46.01, "so2": 64.07, "co": 28.01}
#: Litres per mole of an ideal gas at 25 degrees Celsius and 1 atm.
MOLAR_VOLUME = 24.45
MISSING = -999.0


def in_common_units(facts: DataFrame) -> DataFrame:
    """Facts with lower-case pollutant names and gases in micrograms per cubic metre.

    Parts per million of a known gas are converted; -999 marks a missing value
    and stays. Unknown units, and ppm of anything else, are left as given.
    """
    parameter, unit = F.trim(F.lower("parameter")), F.trim(F.lower("unit"))
    masses = [F.when(parameter == gas, F.lit(mass)) for gas, mass in MOLAR_MASS.items()]
    mass = F.when(unit == "ppm", F.coalesce(*masses))
    value = (F.when(mass.isNull() | (F.col("value") == MISSING), F.col("value"))
             .otherwise(F.col("value") * 1000 * mass / MOLAR_VOLUME))
    known = unit.isin(*MICROGRAM_SPELLINGS) | mass.isNotNull()
    return facts.withColumns({"parameter": parameter, "value": value,
                              "unit": F.when(known, F.lit(MICROGRAMS)).otherwise(F.col("unit"))})
