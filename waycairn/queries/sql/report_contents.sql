-- uses: review_decisions, report_lines
SELECT plan_id, line_no, section, content FROM report_lines JOIN review_decisions USING (plan_id) WHERE status = 'approved'
