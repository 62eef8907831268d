"""Security product catalog: risk coverage by tier, recommendations and rule checks.

Tiers are ordered Basic < Balanced < Advanced and a tier includes the products
of the tiers below it.  The catalog and the risk table are small lookup
tables; every step is still a DataFrame plan (joins on category, windows per
tier), so the same code runs when they grow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.sources.tables import read_table

# Product tiers from lowest to highest.
TIERS = ["Basic", "Balanced", "Advanced"]


def tier_rank(col: Column) -> Column:
    """0, 1, 2 for Basic, Balanced, Advanced; null for anything else."""
    return F.array_position(F.array(*[F.lit(t) for t in TIERS]), col) - 1


_TIER_SQL = "CASE {c} WHEN 'Basic' THEN 0 WHEN 'Balanced' THEN 1 WHEN 'Advanced' THEN 2 END"

# DuckDB: cumulative covered risk share per tier, risks taken in descending share.
COVERAGE_CURVE_SQL = f"""
WITH p AS (SELECT DISTINCT product_name, trim(exploit_category) AS cat, {_TIER_SQL.format(c='package')} AS tr FROM products),
tiers AS (SELECT * FROM (VALUES ('Basic', 0), ('Balanced', 1), ('Advanced', 2)) t(package, tr)),
per_tier AS (SELECT t.package, p.cat, count(DISTINCT p.product_name) AS n FROM tiers t JOIN p ON p.tr <= t.tr GROUP BY 1, 2),
any_tier AS (SELECT cat, count(DISTINCT product_name) AS n FROM p GROUP BY cat),
r AS (SELECT trim(exploit_category) AS cat, cause_pct,
             row_number() OVER (ORDER BY cause_pct DESC, cause_ref_specific) AS rank
      FROM risks WHERE industry = 'Finance'),
s AS (SELECT t.package, r.rank, r.cat, r.cause_pct,
             CASE WHEN a.n IS NULL OR a.n = 0 THEN 0 ELSE r.cause_pct * coalesce(pt.n, 0) / a.n END AS covered
      FROM r CROSS JOIN tiers t LEFT JOIN any_tier a ON a.cat = r.cat
      LEFT JOIN per_tier pt ON pt.package = t.package AND pt.cat = r.cat)
SELECT package, CAST(rank AS INTEGER) AS rank, cat AS exploit_category, cause_pct,
       sum(covered) OVER (PARTITION BY package ORDER BY rank) AS cumulative
FROM s
"""

# DuckDB: products ranked by weighted closeness to the requested profile.
RECOMMEND_BY_SIMILARITY_SQL = """
WITH b AS (SELECT min(selling_price) AS s0, max(selling_price) AS s1,
                  min(selling_price - supplier_price) AS m0, max(selling_price - supplier_price) AS m1,
                  min(supplier_price) AS p0, max(supplier_price) AS p1 FROM products),
s AS (SELECT product_name, package,
        0.5 * (CASE WHEN s1 = s0 THEN 1 ELSE 1 - abs(selling_price - 100) / (s1 - s0) END)
      + 0.3 * (CASE WHEN m1 = m0 THEN 1 ELSE ((selling_price - supplier_price) - m0) / (m1 - m0) END)
      + 0.2 * (CASE WHEN p1 = p0 THEN 1 ELSE (p1 - supplier_price) / (p1 - p0) END) AS score
      FROM products, b)
SELECT product_name, package, score,
       CAST(row_number() OVER (ORDER BY score DESC, product_name, package) AS INTEGER) AS rank FROM s
"""

# DuckDB: the typed risk table with per-industry totals.
RISK_SHARES_SQL = """
SELECT industry, trim(exploit_category) AS exploit_category, cause_pct,
       CASE WHEN regexp_full_match(replace(firm_count_us, ',', ''), '\\d+') THEN TRY_CAST(replace(firm_count_us, ',', '') AS BIGINT) END AS firm_count,
       cause_pct / sum(cause_pct) OVER (PARTITION BY industry) AS share_of_industry,
       sum(cause_pct) OVER (PARTITION BY industry) AS industry_total
FROM risks
"""


def coverage_curve(risks: DataFrame, products: DataFrame, industry: str = "Finance") -> DataFrame:
    """Running share of an industry's risk covered by each tier, largest risks first.

    A risk's share is split evenly over all products addressing its category;
    a tier covers the part belonging to the products it includes.
    """
    all_tiers = F.array(*[F.lit(t) for t in TIERS])
    prods = products.select("product_name", F.trim("exploit_category").alias("cat"),
                            tier_rank(F.col("package")).alias("ptr"))
    # Each product row is listed in its own tier and every tier above it.
    in_tier = prods.where(F.col("ptr").isNotNull()).select(
        "product_name", "cat", F.explode(F.slice(all_tiers, F.col("ptr") + 1, len(TIERS))).alias("package"))
    per_tier = in_tier.groupBy("package", "cat").agg(F.count_distinct("product_name").alias("n"))
    any_tier = prods.groupBy("cat").agg(F.count_distinct("product_name").alias("n_any"))
    # The risk table of one industry is small; its ranking window is bounded by it.
    ranked = (risks.where(F.col("industry") == industry)
              .select(F.trim("exploit_category").alias("cat"), "cause_pct", "cause_ref_specific")
              .withColumn("rank", F.row_number().over(Window.orderBy(F.col("cause_pct").desc(),
                                                                     "cause_ref_specific"))))
    grid = ranked.withColumn("package", F.explode(all_tiers))
    shares = (grid.join(any_tier, "cat", "left").join(per_tier, ["package", "cat"], "left")
              .withColumn("covered", F.when(F.coalesce(F.col("n_any"), F.lit(0)) == 0, F.lit(0.0))
                          .otherwise(F.col("cause_pct") * F.coalesce(F.col("n"), F.lit(0)) / F.col("n_any"))))
    running = Window.partitionBy("package").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    return shares.select("package", F.col("rank").cast("int"), F.col("cat").alias("exploit_category"),
                         "cause_pct", F.sum("covered").over(running).alias("cumulative"))


def recommend_by_constraints(requests: DataFrame, catalog: DataFrame, k: int = 3) -> DataFrame:
    """Best k catalog products per request ``(package, category, budget)``.

    A product fits when its category matches, its tier is at or below the
    request's and its price is within budget.  Priority: larger margin, then
    lower price, then name.
    """
    req = requests.select(F.col("package").alias("req_package"), F.col("category").alias("req_category"),
                          "budget")
    fits = catalog.join(req, (catalog["category"] == req["req_category"])
                        & (tier_rank(catalog["package"]) <= tier_rank(req["req_package"]))
                        & (catalog["selling_price"] <= req["budget"]))
    priority = Window.partitionBy("req_package", "req_category").orderBy(
        (F.col("selling_price") - F.col("supplier_price")).desc(), F.col("selling_price").asc(),
        F.col("product_name").asc(), F.col("package").asc())
    return (fits.withColumn("rank", F.row_number().over(priority)).where(F.col("rank") <= k)
            .select(F.col("req_package").alias("package"), F.col("req_category").alias("category"),
                    F.col("rank").cast("int"), "product_name", "selling_price"))


def recommend_by_similarity(catalog: DataFrame, target_price: float = 100.0,
                            weights: tuple[float, float, float] = (0.5, 0.3, 0.2)) -> DataFrame:
    """Rank products by a weighted mean of range-scaled attribute scores.

    Closer-is-better selling price (to ``target_price``), more-is-better margin
    and less-is-better supplier price; an attribute with zero range scores 1.
    """
    margin = F.col("selling_price") - F.col("supplier_price")
    b = catalog.agg(F.min("selling_price").alias("s0"), F.max("selling_price").alias("s1"),
                    F.min(margin).alias("m0"), F.max(margin).alias("m1"),
                    F.min("supplier_price").alias("p0"), F.max("supplier_price").alias("p1"))

    def scaled(zero_range: Column, value: Column) -> Column:
        return F.when(zero_range, F.lit(1.0)).otherwise(value)

    s0, s1, m0, m1, p0, p1 = (F.col(c) for c in ("s0", "s1", "m0", "m1", "p0", "p1"))
    closer = scaled(s1 == s0, 1 - F.abs(F.col("selling_price") - target_price) / (s1 - s0))
    more = scaled(m1 == m0, (margin - m0) / (m1 - m0))
    less = scaled(p1 == p0, (p1 - F.col("supplier_price")) / (p1 - p0))
    wc, wm, ws = weights
    score = (wc * closer + wm * more + ws * less) / (wc + wm + ws)
    scored = catalog.crossJoin(F.broadcast(b)).select("product_name", "package", score.alias("score"))
    # The catalog is a bounded lookup table, so one ordered window over it is fine.
    rank = F.row_number().over(Window.orderBy(F.col("score").desc(), "product_name", "package"))
    return scored.withColumn("rank", rank.cast("int"))


def validate_bundles(catalog: DataFrame) -> DataFrame:
    """Rule violations of the tiered catalog, one row each (none when all rules hold).

    1. every package has a product in every product category of the catalog;
    2. a package has at most one product per category;
    3. product count and summed price rise strictly from tier to tier;
    4. selling price at least the supplier price, both positive.
    """
    tiers = F.array(*[F.lit(t) for t in TIERS])
    present = catalog.groupBy("category").agg(F.collect_set("package").alias("pk"))
    rule1 = present.select(F.lit(1).alias("rule"), F.explode(F.array_except(tiers, "pk")).alias("package"),
                           "category").withColumn("detail", F.concat(F.lit("no product in category "),
                                                                     F.col("category")))
    counts = catalog.groupBy("package", "category").agg(F.count(F.lit(1)).alias("n"))
    rule2 = counts.where(F.col("n") > 1).select(
        F.lit(2).alias("rule"), "package", "category",
        F.concat(F.col("n").cast("string"), F.lit(" products in one category")).alias("detail"))
    per_tier = catalog.groupBy("package").agg(F.count(F.lit(1)).alias("n"), F.sum("selling_price").alias("s"))
    # One row per tier: the ordered window is over three rows.
    w = Window.orderBy(tier_rank(F.col("package")))
    steps = per_tier.where(tier_rank(F.col("package")).isNotNull()).select(
        "package", "n", "s", F.lag("n").over(w).alias("pn"), F.lag("s").over(w).alias("ps"))
    rule3 = steps.where(F.col("pn").isNotNull() & ((F.col("n") <= F.col("pn")) | (F.col("s") <= F.col("ps")))).select(
        F.lit(3).alias("rule"), "package", F.lit(None).cast("string").alias("category"),
        F.format_string("count %d after %d, price %.2f after %.2f", "n", "pn", "s", "ps").alias("detail"))
    bad_price = ~((F.col("selling_price") >= F.col("supplier_price")) & (F.col("selling_price") > 0)
                  & (F.col("supplier_price") > 0))
    rule4 = catalog.where(F.coalesce(bad_price, F.lit(True))).select(
        F.lit(4).alias("rule"), "package", "category",
        F.format_string("%s: selling %s, supplier %s", "product_name", F.col("selling_price").cast("string"),
                        F.col("supplier_price").cast("string")).alias("detail"))
    return rule1.unionByName(rule2).unionByName(rule3).unionByName(rule4) \
        .select(F.col("rule").cast("int"), "package", "category", "detail")


def risk_shares_clean(risks: DataFrame) -> DataFrame:
    """Typed risk rows: trimmed category, firm count from comma text, industry shares."""
    digits = F.regexp_replace("firm_count_us", ",", "")
    industry = Window.partitionBy("industry")
    total = F.sum("cause_pct").over(industry)
    return risks.select(
        "industry", F.trim("exploit_category").alias("exploit_category"), "cause_pct",
        F.when(digits.rlike(r"^\d+$"), digits.try_cast("bigint")).alias("firm_count"),
        (F.col("cause_pct") / total).alias("share_of_industry"), total.alias("industry_total"))


def coverage_curve_job(spark: SparkSession, root: str) -> DataFrame:
    return coverage_curve(read_table(spark, root, "risks"), read_table(spark, root, "products"))


def recommend_by_similarity_job(spark: SparkSession, root: str) -> DataFrame:
    return recommend_by_similarity(read_table(spark, root, "products"))


def validate_bundles_job(spark: SparkSession, root: str) -> DataFrame:
    return validate_bundles(read_table(spark, root, "products"))


def risk_shares_clean_job(spark: SparkSession, root: str) -> DataFrame:
    return risk_shares_clean(read_table(spark, root, "risks"))


def bundle_offers(templates: DataFrame, products: DataFrame) -> DataFrame:
    """Every package of every template, with what its products cost in the catalog.

    A product listed several times costs its lowest price; ``missing`` counts names the catalog lacks.
    """
    prices = products.groupBy(F.col("product_name").alias("ref")).agg(F.min("selling_price").alias("price"))
    packages = templates.select("template_id", F.posexplode("result_packages").alias("place", "offer"))
    refs = packages.select("template_id", "place", F.explode_outer("offer.product_refs").alias("ref"))
    costs = refs.join(prices.withColumn("listed", F.lit(1)), "ref", "left").groupBy("template_id", "place").agg(
        F.coalesce(F.sum("price"), F.lit(0.0)).alias("catalog_price"),
        F.count_if(F.col("ref").isNotNull() & F.col("listed").isNull()).cast("int").alias("missing"))
    return packages.join(costs, ["template_id", "place"]).select(
        "template_id", F.col("offer.result_package_type").alias("package"), F.col("offer.package_price").alias("package_price"),
        "catalog_price", "missing")


def select_bundle(profiles: DataFrame, templates: DataFrame, products: DataFrame) -> DataFrame:
    """Match each client to the bundle templates of its industry whose two rating ranges hold its ratings.

    A range holds its lower bound but not its upper one, and -1 means no upper bound.  One row per client,
    fitting template and package; a client that no template fits has one row with nulls.
    """
    def industry(df: DataFrame) -> Column:
        return F.lower(F.trim(df["industry"]))

    def holds(kind: str, rating: Column) -> Column:
        return F.exists("rating_range", lambda r: (r["rating_threshold_type"] == kind) & (rating >= r["lower_value"])
                        & ((r["threshold_value"] == -1) | (rating < r["threshold_value"])))

    ranges = templates.select("template_id", industry(templates).alias("offered_to"), "rating_range")
    fits = ((industry(profiles) == F.col("offered_to")) & holds("SCALED", F.col("scaled_rating"))
            & holds("MATURITY", F.col("maturity_rating")))
    matched = profiles.join(ranges, fits, "left").select("client_id", "template_id")
    return matched.join(bundle_offers(templates, products), "template_id", "left").select(
        "client_id", "template_id", "package", "package_price", "catalog_price", "missing")


def select_bundle_job(spark: SparkSession, root: str) -> DataFrame:
    return select_bundle(*(read_table(spark, root, name) for name in ("client_profiles", "bundle_templates", "products")))


# DuckDB: the same match over unnested ranges and packages.
SELECT_BUNDLE_SQL = """
WITH r AS (SELECT template_id, lower(trim(industry)) AS industry, unnest(rating_range) AS r FROM bundle_templates),
price AS (SELECT product_name, min(selling_price) AS price FROM products GROUP BY 1),
q AS (
  SELECT template_id, p.result_package_type AS package, p.package_price AS package_price, unnest(p.product_refs) AS ref
  FROM (SELECT template_id, unnest(result_packages) AS p FROM bundle_templates)),
c AS (
  SELECT template_id, package, package_price, coalesce(sum(price), 0) AS catalog_price,
         CAST(count(*) FILTER (WHERE product_name IS NULL) AS INTEGER) AS missing
  FROM q LEFT JOIN price ON product_name = ref GROUP BY 1, 2, 3),
m AS (
  SELECT client_id, s.template_id FROM client_profiles c
  JOIN r s ON s.industry = lower(trim(c.industry)) AND s.r.rating_threshold_type = 'SCALED'
   AND scaled_rating >= s.r.lower_value AND (s.r.threshold_value = -1 OR scaled_rating < s.r.threshold_value)
  JOIN r t ON t.template_id = s.template_id AND t.r.rating_threshold_type = 'MATURITY'
   AND maturity_rating >= t.r.lower_value AND (t.r.threshold_value = -1 OR maturity_rating < t.r.threshold_value))
SELECT client_id, template_id, package, package_price, catalog_price, missing
FROM client_profiles LEFT JOIN m USING (client_id) LEFT JOIN c USING (template_id)
"""
