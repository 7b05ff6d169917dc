"""scanlake: imaging-metadata analytics on Apache Spark.

DICOMweb JSON instance headers land in a raw (bronze) table; scanlake extracts
typed attributes, rolls instances up into classified series (silver) and offers
DataFrame operators for fleet distributions, vendor thresholds, trends,
coverage audits, radiation dose, scanner utilisation, research cohorts, tag
exploration and privacy protection.  Every operator is a lazy
``DataFrame -> DataFrame`` transformation built from Spark's own functions.
"""

__version__ = "0.1.0"
