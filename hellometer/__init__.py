"""Product-adoption analytics over database client handshakes, on Apache Spark.

A client sends a handshake when it connects to a project. Organisations own projects and are billed for them.
Handshake records use the following columns throughout the library:

    ts   time received (UTC)      os    operating system      p    platform string
    gid  project id               osa   OS architecture       a    application name
    d    driver (client library)  osv   OS version            sv   server version
    dv   driver version

The flat warehouse table also has ``processed_date``, the arrival date as a string.
"""

__version__ = "0.1.0"
