"""Field geometry and movement expressions.

Raw tracking has ``x`` along the field (0-120 yards, end zones included) and ``y``
across it (0-53.3).  After :func:`normalized_position` every play runs "up" the
field: ``x`` is lateral and ``y`` downfield.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field constants in yards.
FIELD_LENGTH = 120.0
FIELD_WIDTH = 160.0 / 3.0
# Lateral centres used to call a turn "inside" (towards 26) and "outside"
# (away from 157/6).  The two differ slightly; both are kept as the study defines them.
INSIDE_CENTRE = 26.0
OUTSIDE_CENTRE = 157.0 / 6.0
# Frames per second of the tracking feed, and the lag that spans half a second.
FRAMES_PER_SECOND = 10
HALF_SECOND_ROWS = 5


def is_left(direction: Column) -> Column:
    return direction == F.lit("left")


def is_right(direction: Column) -> Column:
    return direction == F.lit("right")


def normalized_x(x: Column, y: Column, direction: Column) -> Column:
    """Lateral coordinate: ``160/3 - y`` for plays going left, ``y`` for plays going right."""
    return F.when(is_left(direction), F.lit(FIELD_WIDTH) - y).when(is_right(direction), y)


def normalized_y(x: Column, y: Column, direction: Column) -> Column:
    """Downfield coordinate: ``120 - x`` for plays going left, ``x`` for plays going right."""
    return F.when(is_left(direction), F.lit(FIELD_LENGTH) - x).when(is_right(direction), x)


def normalized_angle(angle: Column, direction: Column) -> Column:
    """Turn an angle by 180 degrees for plays going left; results above 360 wrap (360 stays)."""
    turned = angle + F.lit(180.0)
    return (F.when(is_left(direction), F.when(turned > 360.0, turned - 360.0).otherwise(turned))
            .when(is_right(direction), angle))


def normalized_yardline(absolute_yardline: Column, direction: Column) -> Column:
    """Line of scrimmage on the normalised downfield axis."""
    return (F.when(is_right(direction), absolute_yardline.cast("double"))
            .when(is_left(direction), F.lit(FIELD_LENGTH) - absolute_yardline))


def displacement_degrees(x: Column, y: Column, lag_x: Column, lag_y: Column) -> Column:
    """Angle of the displacement from the lagged position, in degrees (-180, 180]."""
    return F.degrees(F.atan2(y - lag_y, x - lag_x))


def is_lateral(angle_deg: Column) -> Column:
    """Movement strictly within 45 degrees of the lateral axis, either way."""
    return ((angle_deg > -45.0) & (angle_deg < 45.0)) | (angle_deg > 135.0) | (angle_deg < -135.0)


def turn_label(angle_deg: Column, x: Column, lag_x: Column, lag_s: Column) -> Column:
    """'inside', 'outside' or 'vert' for one frame; any unknown input gives 'vert'.

    inside: lateral, moving faster than 1 yd/s half a second ago, and closer to the
    inside centre than half a second ago; outside: the same with farther from the
    outside centre.  The inside test is applied first.
    """
    moving = is_lateral(angle_deg) & (lag_s > 1.0)
    inside = moving & (F.abs(F.lit(INSIDE_CENTRE) - x) < F.abs(F.lit(INSIDE_CENTRE) - lag_x))
    outside = moving & (F.abs(F.lit(OUTSIDE_CENTRE) - x) > F.abs(F.lit(OUTSIDE_CENTRE) - lag_x))
    return F.when(inside, F.lit("inside")).when(outside, F.lit("outside")).otherwise(F.lit("vert"))


def window_frames(seconds: Column) -> Column:
    """Frames spanned by a duration in seconds, rounded up (doubles throughout)."""
    return F.ceil(seconds.cast("double") * F.lit(float(FRAMES_PER_SECOND)))
