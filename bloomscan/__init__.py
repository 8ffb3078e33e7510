"""bloomscan: Spark jobs for dated, geolocated algal-bloom observations.

The package turns landed observation files, weather archive responses and
citizen reports into clean tables, hotspot maps, radius and nearest-site
answers, situation-report data blocks and a severity classifier with point
and climate-scenario forecasts.  Every job is a DataFrame plan; single
requests are answered in bulk as probe tables.
"""

from bloomscan.session import build_session, checkpoint_root

__all__ = ["build_session", "checkpoint_root"]
