-- uses: overall_vulnerability
SELECT * EXCLUDE (is_most_vulnerable) FROM overall_vulnerability WHERE is_most_vulnerable
