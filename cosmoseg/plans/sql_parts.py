"""SQL text, in DuckDB's dialect, that states what the feature jobs return.

The tests run these statements over the same Parquet tables (registered as views under
their table names) and compare them with the DataFrame jobs.
"""

# Answer text -> code; the same vocabulary as cosmoseg.functions.vocab.
ANSWER_CODES_CTE = """answer_codes(response, code) AS (VALUES
  ('좋음','2'), ('보통','1'), ('좋지않음','0'),
  ('순함','2'), ('적당함','1'), ('자극적임','0'),
  ('심함','0'), ('없음','2'),
  ('건성','a'), ('지성','b'), ('복합성','c'), ('민감성','d'))"""

CLEAN_ROWS_CTE = """clean_rows AS (
  SELECT r.pdt_id, r.review_detailquestion, r.response, r.response_percent, r.response_pos,
         r.crawled_at, TRY_CAST(c.code AS INTEGER) AS score_code,
         CASE WHEN c.code IN ('a','b','c','d') THEN c.code END AS skin_letter
  FROM review_detail r JOIN answer_codes c ON r.response = c.response
  WHERE r.response_percent IS NOT NULL AND NOT isnan(r.response_percent)
    AND r.response_percent <> 0
    AND NOT (contains(r.review_detailquestion, '발색력') OR contains(r.review_detailquestion, '피부톤')
             OR contains(r.review_detailquestion, '지속력')))"""

SCORED_CTE = """scored AS (
  SELECT pdt_id, review_detailquestion, response, response_percent, response_pos, crawled_at,
         CASE WHEN contains(review_detailquestion, '발림성') THEN 'spreadability'
              WHEN contains(review_detailquestion, '피부타입') THEN 'skin_type'
              WHEN contains(review_detailquestion, '자극도') THEN 'irritation'
              WHEN contains(review_detailquestion, '끈적임') THEN 'stickiness'
              WHEN contains(review_detailquestion, '향') THEN 'scent' END AS feature,
         CAST(score_code * response_percent AS DOUBLE) AS score,
         CASE WHEN score_code IS NULL THEN skin_letter END AS category
  FROM clean_rows)"""

PIVOT_CTE = """chosen AS (
  SELECT *, row_number() OVER (PARTITION BY pdt_id, feature
            ORDER BY crawled_at DESC, response_pos ASC, score DESC NULLS LAST,
                     category ASC NULLS LAST) AS rn
  FROM scored WHERE feature IS NOT NULL),
pivoted AS (
  SELECT pdt_id,
         max(CASE WHEN feature = 'spreadability' THEN score END) AS spreadability,
         max(CASE WHEN feature = 'skin_type' THEN category END) AS skin_type,
         max(CASE WHEN feature = 'irritation' THEN score END) AS irritation,
         max(CASE WHEN feature = 'stickiness' THEN score END) AS stickiness,
         max(CASE WHEN feature = 'scent' THEN score END) AS scent
  FROM chosen WHERE rn = 1 GROUP BY pdt_id)"""

PRICES_CTE = """prices AS (
  SELECT pdt_id, avg(price) AS price FROM products
  WHERE pdt_id IN (SELECT pdt_id FROM clean_rows) GROUP BY pdt_id)"""

COMPLETE_CTE = """complete AS (
  SELECT v.pdt_id, spreadability, skin_type, irritation, stickiness, scent, price
  FROM pivoted v JOIN prices p ON v.pdt_id = p.pdt_id
  WHERE irritation IS NOT NULL AND skin_type IS NOT NULL AND stickiness IS NOT NULL
    AND scent IS NOT NULL)"""

FEATURES_CTE = """features AS (
  SELECT pdt_id, CAST(trunc(spreadability) AS INTEGER) AS spreadability,
         CAST(trunc(irritation) AS INTEGER) AS irritation,
         CAST(trunc(stickiness) AS INTEGER) AS stickiness,
         CAST(trunc(scent) AS INTEGER) AS scent, price,
         CAST(skin_type = 'a' AS INTEGER) AS skintype_a, CAST(skin_type = 'b' AS INTEGER) AS skintype_b,
         CAST(skin_type = 'c' AS INTEGER) AS skintype_c, CAST(skin_type = 'd' AS INTEGER) AS skintype_d
  FROM complete WHERE spreadability IS NOT NULL AND price IS NOT NULL)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


FEATURE_CTES = with_ctes(ANSWER_CODES_CTE, CLEAN_ROWS_CTE, SCORED_CTE, PIVOT_CTE, PRICES_CTE,
                         COMPLETE_CTE, FEATURES_CTE)
