SELECT department_id, department FROM departments
