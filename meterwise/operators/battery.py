"""The lowest cost of a day's electricity with a home battery, all prices and use known ahead.

The least cost so far is a convex function of the battery's content, kept as its value at an
empty battery and pieces of rising slope. A half-hour's own least cost, as a function of how much
it changes the content, is convex too. The sum over both is minimised by merging their
pieces in order of slope, then cutting off what a battery can't hold.
"""

from __future__ import annotations

from collections.abc import Sequence


def _half_hour(price: float, kwh: float, power: float, efficiency: float) -> tuple[float, float, list[tuple[float, float]]]:
    """Lowest change of content, its cost, and (slope, length) of the cost up to the highest change."""
    spare = max(0.0, power - kwh)
    if price >= 0:
        # Discharge to cover the use (beyond that, content can only be wasted), then charge.
        used = min(kwh, power)
        wasted = (1 - efficiency) * spare
        return -used - wasted, price * (kwh - used), [(0.0, wasted), (price, used), (price / efficiency, efficiency * power)]
    # Buying more earns money, so the battery charges and discharges at once.
    lowest, turn = efficiency * spare - power, (efficiency - 1) * power
    return lowest, price * max(0.0, kwh - power), [(price / efficiency, turn - lowest), (price, power)]


def cost_with_battery(prices: Sequence[float], kwh: Sequence[float], capacity: float, power: float, efficiency: float) -> float:
    """Least sum of price x bought kWh, with the battery empty before and after."""
    cost, pieces = 0.0, []
    for price, used in zip(prices, kwh):
        low, least, more = _half_hour(price, used, power, efficiency)
        cost += least
        merged, pieces, room = sorted(pieces + more), [], capacity
        for slope, length in merged:
            below = min(length, -low)  # up to an empty battery
            if below > 0:
                cost += slope * below
                low += below
                length -= below
            if length > 0 and room > 0:
                pieces.append((slope, min(length, room)))
                room -= length
    return cost
