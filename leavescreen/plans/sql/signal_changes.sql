-- Consecutive scorings of a request whose signals differ (NULL differs from text).
SELECT request_no, member_id, from_day, from_signal, to_day, to_signal FROM (
    SELECT request_no, member_id,
           lag(predicted_on) OVER w AS from_day, lag(signal) OVER w AS from_signal,
           lag(1) OVER w AS has_prev, predicted_on AS to_day, signal AS to_signal
    FROM (SELECT DISTINCT request_no, member_id, predicted_on, signal FROM predictions) d
    WINDOW w AS (PARTITION BY request_no, member_id ORDER BY predicted_on ASC NULLS LAST, signal ASC NULLS LAST)) x
WHERE has_prev IS NOT NULL AND from_signal IS DISTINCT FROM to_signal
