"""tessera: Spark-native jobs for everyday analytics data work.

The library is a set of plain functions, DataFrame in and DataFrame out,
grouped by what they touch:

* ``sources``   -- explicit-schema readers and writers for the input tables,
                   landed JSON batches, text dumps and catalog tables;
* ``functions`` -- Column expressions (date parsing, bucketing, tokenising,
                   distribution functions) that stay inside the JVM;
* ``operators`` -- reusable table operators (dedup, unpivot, profiling,
                   frequencies, quantiles, regression, upserts);
* ``plans``     -- the end-to-end jobs of each subject area, one function per
                   named query, each taking ``(spark, data_dir)``;
* ``streaming`` -- the file-stream variant of the warehouse load.
"""

__version__ = "0.1.0"
